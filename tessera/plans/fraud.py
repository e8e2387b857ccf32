"""Card-fraud detection: ingest, profile, correlate, split, scale, classify.

Transactions carry an ``id``, 28 anonymized features ``V1`` .. ``V28``, an
``Amount`` and the label ``Class`` (1 for fraud).  NaN marks a missing value.
One exact stratified split (20% test, seed 42) is written once and every
model trains on its training rows only; missing features take the training
mean, scaling uses training statistics only.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.casts import nan_to_null
from tessera.operators.correlation import (
    correlation_matrix, rank_correlations, top_correlated_matrix,
)
from tessera.operators.ml import models
from tessera.operators.ml.metrics import binary_metrics
from tessera.operators.ml.prepare import (
    Scaler, balanced_class_weights, positive_class_weight, weight_column,
)
from tessera.operators.ml.split import stratified_split
from tessera.operators.profiling import null_counts, preview, profile_columns
from tessera.sources.tables import csv_header, read_csv, read_csv_lines, read_table, source_version, table_path
from tessera.sources.warehouse import Warehouse

TRANSACTIONS = "card_transactions"
ID, LABEL = "id", "Class"
FEATURES = [f"V{i}" for i in range(1, 29)] + ["Amount"]
TRANSACTION_SCHEMA = T.StructType(
    [T.StructField(ID, T.LongType())]
    + [T.StructField(c, T.DoubleType()) for c in FEATURES]
    + [T.StructField(LABEL, T.IntegerType())])
TEST_SIZE, SEED = 0.2, 42
MODEL_NAMES = ("logistic_regression", "decision_tree", "random_forest", "boosted_trees")


# -- ingest ----------------------------------------------------------------

def enforce_schema(df: DataFrame, extra: Sequence[Column] = ()) -> DataFrame:
    """The declared columns and types, and any ``extra`` ones; NaN in any double becomes NULL."""
    out = []
    for f in TRANSACTION_SCHEMA.fields:
        c = F.col(f.name).cast(f.dataType)
        out.append((nan_to_null(c) if isinstance(f.dataType, T.DoubleType) else c).alias(f.name))
    return df.select(*out, *extra)


def ingest_transactions(df: DataFrame, keep: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Split transactions into valid rows and quarantined rows with a reason.

    A row is bad when its id is NULL or repeated, or its label is not 0 or 1, or when
    the column ``problem``, if there is one, already says why.  Quarantined rows also
    have the columns ``keep``.  Repeated ids are found by an aggregation (partial
    counts before the shuffle) joined back on the id.
    """
    known = F.col("problem") if "problem" in df.columns else F.lit(None).cast("string")
    typed = enforce_schema(df, [F.col(c) for c in keep] + [known.alias("_known")])
    repeated = (typed.where(F.col(ID).isNotNull()).groupBy(ID)
                .agg(F.count(F.lit(1)).alias("_copies")).where(F.col("_copies") > 1))
    marked = typed.join(repeated, ID, "left")
    reason = (F.when(F.col("_known").isNotNull(), F.col("_known"))
              .when(F.col(ID).isNull(), "id is NULL")
              .when(F.col("_copies").isNotNull(), "id occurs more than once")
              .when(~F.coalesce(F.col(LABEL).isin(0, 1), F.lit(False)), "Class is not 0 or 1"))
    marked = marked.withColumn("reason", reason)
    cols = [f.name for f in TRANSACTION_SCHEMA.fields]
    valid = marked.where(F.col("reason").isNull()).select(*cols)
    bad = marked.where(F.col("reason").isNotNull()).select(*cols, *keep, "reason")
    return valid, bad


def is_csv(source: str) -> bool:
    """True for a CSV export, false for a folder of raw tables."""
    return source.lower().rstrip("/").endswith(".csv")


def raw_transactions(spark: SparkSession, source: str) -> DataFrame:
    """The transactions of a folder of raw tables, or of a CSV export with a header.

    ``source`` ends in ``.csv`` for an export (one file, or a folder or pattern of
    that ending).  Its columns are matched by name to the declared types; others
    stay text.
    """
    if not is_csv(source):
        return read_table(spark, source, TRANSACTIONS)
    declared = {f.name: f for f in TRANSACTION_SCHEMA.fields}
    header = csv_header(spark, source)
    return read_csv(spark, source, T.StructType(
        [declared.get(c, T.StructField(c, T.StringType())) for c in header]))


def transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions with the declared schema and NaN turned into NULL."""
    return enforce_schema(raw_transactions(spark, folder))


# -- split and preparation ---------------------------------------------------

def split_transactions(df: DataFrame) -> DataFrame:
    """The exact stratified split (20% test, seed 42) of typed transactions."""
    return stratified_split(df, LABEL, ID, TEST_SIZE, SEED)


def training_frame(split: DataFrame, scaler: Scaler, scale: bool,
                   weights: dict[int, float] | None) -> DataFrame:
    """``id``, label, features vector and (optionally) weight, for every row."""
    cols = [scaler.filled(c, scale).alias(c) for c in FEATURES]
    extra = [weight_column(weights, LABEL).alias("weight")] if weights else []
    filled = split.select(ID, LABEL, "split", F.col(LABEL).cast("double").alias("label"),
                          *cols, *extra)
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    return assembler.transform(filled).select(ID, LABEL, "split", "label", "features", *(
        ["weight"] if weights else []))


def _collect_weights(df: DataFrame, key: str, value: str) -> dict[int, float]:
    return {r[key]: r[value] for r in df.collect()}


def fit_predict(split: DataFrame, model: str) -> DataFrame:
    """Fit one named model on the training rows; predict the test rows."""
    train = split.where(F.col("split") == "train")
    if model == "random_forest":
        scaler, scale, weights = Scaler.fit(train, FEATURES), False, None
    else:
        scaler, scale = Scaler.fit(train, FEATURES), True
        if model == "boosted_trees":
            pos = positive_class_weight(train, LABEL).first()
            weights = {0: 1.0, 1: float(pos["scale_pos_weight"])}
        else:
            weights = _collect_weights(balanced_class_weights(train, LABEL), LABEL, "weight")
    frame = training_frame(split, scaler, scale, weights)
    train_rows = frame.where(F.col("split") == "train")
    if model == "logistic_regression":
        estimator = models.logistic_regression(train_rows.count())
    elif model == "decision_tree":
        estimator = models.decision_tree()
    elif model == "random_forest":
        estimator = models.random_forest()
    elif model == "boosted_trees":
        estimator = models.boosted_trees()
    else:
        raise ValueError(f"unknown model {model!r}")
    fitted = estimator.fit(train_rows)
    scored = fitted.transform(frame.where(F.col("split") == "test"))
    return scored.select(ID, LABEL, F.col("prediction").cast("int").alias("prediction"))


@dataclass(frozen=True)
class FraudModel:
    """The fitted logistic model with the training means and deviations it needs."""

    scaler: Scaler
    fitted: LogisticRegressionModel

    @classmethod
    def fit(cls, split: DataFrame) -> FraudModel:
        """Fit on the training rows of a split, missing features filled with their means."""
        train = split.where(F.col("split") == "train")
        scaler = Scaler.fit(train, FEATURES)
        weights = _collect_weights(balanced_class_weights(train, LABEL), LABEL, "weight")
        frame = training_frame(train, scaler, True, weights)
        return cls(scaler, models.logistic_regression(frame.count()).fit(frame))

    def save(self, path: str) -> None:
        """Write the model and its scaling below ``path``."""
        rows = [(c, self.scaler.means[c], self.scaler.stds[c]) for c in FEATURES]
        self.fitted.save(f"{path}/model")
        SparkSession.active().createDataFrame(rows, "feature string, mean double, std double").write.parquet(f"{path}/scaling")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FraudModel:
        """Read a saved model."""
        rows = {r.feature: r for r in spark.read.parquet(f"{path}/scaling").collect()}
        scaler = Scaler({c: rows[c].mean for c in FEATURES}, {c: rows[c].std for c in FEATURES})
        return cls(scaler, LogisticRegressionModel.load(f"{path}/model"))

    def score(self, transactions: DataFrame, keep: Mapping[str, Column] | None = None) -> DataFrame:
        """``id``, the probability of fraud and whether it is at least a half, from the features alone.

        ``keep`` names further columns of ``transactions`` to pass on.
        """
        kept = keep or {}
        filled = enforce_features(transactions, kept).select(ID, *kept, *[self.scaler.filled(c, True).alias(c) for c in FEATURES])
        scored = self.fitted.transform(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(filled))
        chance = F.get(vector_to_array("probability"), F.lit(1))
        return scored.select(ID, chance.alias("fraud_probability"), (chance >= 0.5).cast("int").alias("prediction"), *kept)


def enforce_features(df: DataFrame, extra: Mapping[str, Column]) -> DataFrame:
    """``id``, ``extra`` columns by name, and the features with their declared types; NaN becomes NULL."""
    return df.select(F.col(ID).cast("bigint").alias(ID), *[c.alias(name) for name, c in extra.items()],
                     *[nan_to_null(F.col(c).cast("double")).alias(c) for c in FEATURES])


def alert_thresholds(scored: DataFrame) -> DataFrame:
    """What an alarm at each probability from 1 to 99 percent raises and catches.

    ``scored`` has ``fraud_probability``, ``label`` and ``money``.  Rows are counted by
    the highest threshold they reach, so at most 101 counts meet on the driver, however
    many transactions there are.
    """
    p = F.col("fraud_probability")
    near = F.floor(p * 100).cast("int")
    # p * 100 may round across a threshold, so both neighbours are compared exactly.
    level = F.when(p >= (near + 1) / 100, near + 1).when(p < near / 100, near - 1).otherwise(near)
    fraud = F.col("label") == 1
    levels = scored.groupBy(level.alias("level")).agg(
        F.count(F.lit(1)).alias("alerts"), F.count_if(fraud).alias("caught"),
        F.coalesce(F.sum(F.when(fraud, nan_to_null("money"))), F.lit(0.0)).alias("money")).collect()
    positives, rows = sum(r.caught for r in levels), []
    for percent in range(1, 100):
        reached = [r for r in levels if r.level >= percent]
        alerts, caught = sum(r.alerts for r in reached), sum(r.caught for r in reached)
        rows.append((percent, alerts, caught, caught / alerts if alerts else 0.0, caught / positives if positives else 0.0,
                     float(sum(r.money for r in reached))))
    return scored.sparkSession.createDataFrame(
        rows, "threshold_percent int, alerts bigint, frauds_caught bigint, precision double, recall double, amount_caught double")


def logistic_coefficients(split: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Coefficients of the balanced logistic model, and the scaling statistics."""
    spark, model = split.sparkSession, FraudModel.fit(split)
    rows = [("intercept", 0, float(model.fitted.intercept))]
    rows += [(c, i + 1, float(w)) for i, (c, w) in enumerate(zip(FEATURES, model.fitted.coefficients))]
    coefficients = spark.createDataFrame(rows, "feature string, position int, coefficient double")
    stats = spark.createDataFrame(
        [(c, model.scaler.means[c], model.scaler.stds[c]) for c in FEATURES],
        "feature string, mean double, std double")
    return coefficients, stats


def compare_classifiers(split: DataFrame) -> DataFrame:
    """Precision, recall, F1 and confusion counts of the four models.

    The models train on the same written split.  Each fit is a chain of small
    Spark jobs, so the four run as concurrent jobs and share the executors.
    """
    def evaluate(name: str) -> DataFrame:
        predictions = fit_predict(split, name)
        metrics = binary_metrics(predictions, LABEL, "prediction").withColumn(
            "model", F.lit(name))
        return _materialize(metrics)

    with ThreadPoolExecutor(max_workers=len(MODEL_NAMES)) as pool:
        parts = list(pool.map(evaluate, MODEL_NAMES))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _materialize(metrics: DataFrame) -> DataFrame:
    """A one-row metrics frame turned into local data (its size is fixed)."""
    spark = metrics.sparkSession
    cols = ["model", "precision", "recall", "f1", "tp", "fp", "fn", "tn"]
    row = metrics.select(*cols).first()
    return spark.createDataFrame(
        [tuple(row[c] for c in cols)],
        "model string, precision double, recall double, f1 double, "
        "tp bigint, fp bigint, fn bigint, tn bigint")


# -- jobs ------------------------------------------------------------------

def fraud_warehouse(spark: SparkSession, warehouse_dir: str | None = None,
                    namespace: str = "fraud") -> Warehouse:
    """The namespace the fraud jobs publish to."""
    return Warehouse(spark, namespace, warehouse_dir)


def written_split(spark: SparkSession, folder: str, wh: Warehouse | None = None) -> DataFrame:
    """The published split of the transactions as they are now, written if missing.

    Every job on the same files reads the same table; changed files get a new one.
    """
    wh = wh or fraud_warehouse(spark)
    path = folder if is_csv(folder) else table_path(folder, TRANSACTIONS)
    name = f"transaction_split_{source_version(spark, path)}"
    if wh.exists(name):
        return wh.read(name)
    return wh.publish(split_transactions(transactions(spark, folder)), name)


def run_ingest_transactions(spark: SparkSession, folder: str, warehouse_dir: str | None = None,
                            namespace: str = "fraud") -> DataFrame:
    """Write the typed table and the quarantine of bad rows; return valid rows."""
    if is_csv(folder):
        return run_ingest_transactions_csv(spark, folder, warehouse_dir, namespace)
    wh = fraud_warehouse(spark, warehouse_dir, namespace)
    valid, bad = ingest_transactions(raw_transactions(spark, folder))
    wh.publish(bad, "transactions_quarantine")
    return wh.publish(valid, "transactions_typed")


def run_ingest_transactions_csv(spark: SparkSession, source: str, warehouse_dir: str | None = None,
                                namespace: str = "fraud_csv") -> DataFrame:
    """Load a folder of CSV files; each data line is either returned typed or quarantined.

    ``transactions_quarantine`` holds the bad lines with their text and the reason.  The
    typed table is written as ``card_transactions.parquet``, so the folder it lies in
    can be given to every fraud job.
    """
    wh = fraud_warehouse(spark, warehouse_dir, namespace)
    valid, bad = ingest_transactions(read_csv_lines(spark, source, TRANSACTION_SCHEMA), ("line",))
    wh.publish(bad.select("line", "reason"), "transactions_quarantine")
    path = table_path(wh.version_path("transactions_typed"), TRANSACTIONS)
    valid.write.parquet(path)
    wh.point("transactions_typed", path)
    return wh.read("transactions_typed")


def run_preview_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """First and last five transactions in file (id) order."""
    return preview(raw_transactions(spark, folder), ID, 5)


def run_profile_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Position, name, type and present-value count of every transaction column."""
    return profile_columns(raw_transactions(spark, folder))


def run_transaction_null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values (NULL or NaN) per transaction column."""
    return null_counts(raw_transactions(spark, folder))


def _matrix(spark: SparkSession, folder: str) -> DataFrame:
    df = transactions(spark, folder)
    return correlation_matrix(df, FEATURES + [LABEL])


def run_correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pairwise-complete Pearson correlation of every pair of columns but id."""
    return _matrix(spark, folder)


def run_target_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Columns ranked by signed correlation with the fraud label."""
    return rank_correlations(_matrix(spark, folder), LABEL)


def run_target_correlation_absolute(spark: SparkSession, folder: str) -> DataFrame:
    """Features ranked by the strength of their correlation with the label."""
    return rank_correlations(_matrix(spark, folder), LABEL, absolute=True,
                             include_target=False)


def run_top_correlated_matrix(spark: SparkSession, folder: str, n: int = 15) -> DataFrame:
    """Correlation matrix of the label and its most correlated columns."""
    computed = _matrix(spark, folder)
    # One row per pair of the declared columns: small, and read three times below.
    matrix = spark.createDataFrame(computed.collect(), computed.schema)
    return top_correlated_matrix(matrix, rank_correlations(matrix, LABEL), n)


def run_stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the exact stratified split and return (id, Class, split)."""
    return written_split(spark, folder).select(ID, LABEL, "split")


def run_positive_class_weight(spark: SparkSession, folder: str) -> DataFrame:
    """Training negatives over training positives, the boosting weight."""
    split = written_split(spark, folder)
    return positive_class_weight(split.where(F.col("split") == "train"), LABEL)


def run_balanced_class_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Balanced class weights from the training rows of the split."""
    split = written_split(spark, folder)
    return balanced_class_weights(split.where(F.col("split") == "train"), LABEL)


def run_standard_scale(spark: SparkSession, folder: str) -> DataFrame:
    """Features standardized with training statistics, for every transaction."""
    split = written_split(spark, folder)
    scaler = Scaler.fit(split.where(F.col("split") == "train"), FEATURES)
    return scaler.transform(split, [ID, "split"])


def run_model(spark: SparkSession, folder: str, model: str) -> DataFrame:
    """Fit the named model on the written split and predict its test rows."""
    return fit_predict(written_split(spark, folder), model)


def run_logistic_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Balanced logistic regression on standardized features; test predictions."""
    return run_model(spark, folder, "logistic_regression")


def run_decision_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Balanced Gini decision tree on standardized features; test predictions."""
    return run_model(spark, folder, "decision_tree")


def run_random_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Unweighted 100-tree forest on unscaled features; test predictions."""
    return run_model(spark, folder, "random_forest")


def run_boosted_trees(spark: SparkSession, folder: str) -> DataFrame:
    """Positive-weighted boosted trees on standardized features; test predictions."""
    return run_model(spark, folder, "boosted_trees")


def run_compare_classifiers(spark: SparkSession, folder: str, warehouse_dir: str | None = None,
                            namespace: str = "fraud") -> DataFrame:
    """Compare the four models on one written split; publish the metrics."""
    wh = fraud_warehouse(spark, warehouse_dir, namespace)
    metrics = compare_classifiers(written_split(spark, folder, wh))
    return wh.publish(metrics, "classifier_metrics")


def run_logistic_coefficients(spark: SparkSession, folder: str, warehouse_dir: str | None = None,
                              namespace: str = "fraud") -> DataFrame:
    """Fit the logistic model; write the split and the scaling statistics used."""
    wh = fraud_warehouse(spark, warehouse_dir, namespace)
    coefficients, stats = logistic_coefficients(written_split(spark, folder, wh))
    wh.publish(stats, "scaling_statistics")
    return coefficients


def run_fraud_alert_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts, frauds caught and their amount on the test transactions, for every alarm threshold."""
    split = written_split(spark, folder)
    tested = split.where(F.col("split") == "test")
    return alert_thresholds(FraudModel.fit(split).score(tested, {"label": F.col(LABEL), "money": F.col("Amount")}))
