"""The four fraud classifiers as MLlib estimators with fixed settings.

Each model trains on a frame holding a ``features`` vector, the label and
(for weighted models) a ``weight`` column, and predicts hard 0/1 labels.
"""

from __future__ import annotations

from pyspark.ml.classification import (
    DecisionTreeClassifier, GBTClassifier, LogisticRegression, RandomForestClassifier,
)


def logistic_regression(n_train: int, label: str = "label", max_iter: int = 1000):
    """L2-penalized logistic regression with C = 1 on balanced weights.

    MLlib minimizes (1 / sum w) * sum w_i loss_i + regParam / 2 * |w|^2.  With
    balanced weights sum w equals the number of training rows, so regParam =
    1 / n_train gives the same minimizer as 0.5 |w|^2 + sum w_i loss_i.  The
    intercept is not penalized.  Features are standardized beforehand.
    """
    return LogisticRegression(featuresCol="features", labelCol=label, weightCol="weight",
                              maxIter=max_iter, regParam=1.0 / n_train, elasticNetParam=0.0,
                              standardization=False, fitIntercept=True, tol=1e-12,
                              threshold=0.5)


def decision_tree(label: str = "label", seed: int = 42):
    """One Gini tree grown to the deepest level MLlib allows (30)."""
    return DecisionTreeClassifier(featuresCol="features", labelCol=label, weightCol="weight",
                                  impurity="gini", maxDepth=30, maxBins=256,
                                  minInstancesPerNode=1, seed=seed)


def random_forest(label: str = "label", seed: int = 42, num_trees: int = 100):
    """100 trees of depth at most 10, two rows per leaf, sqrt-feature subsets."""
    return RandomForestClassifier(featuresCol="features", labelCol=label,
                                  numTrees=num_trees, maxDepth=10, minInstancesPerNode=2,
                                  featureSubsetStrategy="sqrt", impurity="gini",
                                  maxBins=32, seed=seed)


def boosted_trees(label: str = "label", seed: int = 42, rounds: int = 100):
    """Gradient-boosted trees for log-loss: 100 rounds, depth 6, rate 0.3."""
    return GBTClassifier(featuresCol="features", labelCol=label, weightCol="weight",
                         lossType="logistic", maxIter=rounds, maxDepth=6, stepSize=0.3,
                         maxBins=32, seed=seed)
