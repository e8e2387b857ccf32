"""Classifier quality floors, confusion laws and the logistic optimum."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tessera.plans import fraud

from .conftest import folder

FLOORS = {"logistic_regression": 0.60, "decision_tree": 0.50, "random_forest": 0.65,
          "boosted_trees": 0.55}


def test_four_models_meet_their_floors(spark):
    path = folder("sf0.1")
    split = fraud.written_split(spark, path)
    test_counts = {r.Class: r["count"] for r in
                   split.where("split = 'test'").groupBy("Class").count().collect()}
    assert test_counts[1] >= 100
    rows = {r.model: r for r in fraud.compare_classifiers(split).collect()}
    assert set(rows) == set(FLOORS)
    for name, r in rows.items():
        assert r.tp + r.fn == test_counts[1] and r.fp + r.tn == test_counts[0]
        assert r.f1 >= FLOORS[name], (name, r.f1)


def test_logistic_coefficients_solve_the_objective(spark):
    path = folder("sf0.01")
    split = fraud.written_split(spark, path)
    coefficients, stats = fraud.logistic_coefficients(split)
    w = {r.feature: r.coefficient for r in coefficients.collect()}
    means = {r.feature: r.mean for r in stats.collect()}
    stds = {r.feature: r.std for r in stats.collect()}
    train = split.where("split = 'train'").select(*fraud.FEATURES, "Class").toPandas()
    x = np.column_stack([((train[c] - means[c]) / stds[c]).fillna(0.0).to_numpy()
                         for c in fraud.FEATURES])
    y = np.where(train["Class"].to_numpy() == 1, 1.0, -1.0)
    n, n_pos = len(y), int((y > 0).sum())
    c = np.where(y > 0, n / (2 * n_pos), n / (2 * (n - n_pos)))

    def gradient(coef, b):
        z = x @ coef + b
        s = c * (-y) / (1.0 + np.exp(y * z))
        return np.concatenate([[s.sum()], coef + x.T @ s])

    g = gradient(np.array([w[f] for f in fraud.FEATURES]), w["intercept"])
    g0 = gradient(np.zeros(len(fraud.FEATURES)), 0.0)
    assert np.linalg.norm(g) <= 1e-6 * np.linalg.norm(g0)


def test_predictions_cover_the_test_rows(spark):
    path = folder("sf0.01")
    split = fraud.written_split(spark, path)
    predicted = fraud.fit_predict(split, "decision_tree")
    tests = split.where("split = 'test'").select("id")
    assert predicted.count() == tests.count()
    assert predicted.join(tests, "id", "left_anti").count() == 0
    assert {r.prediction for r in predicted.select("prediction").distinct().collect()} <= {0, 1}
    assert predicted.where(F.col("Class").isNull()).count() == 0
