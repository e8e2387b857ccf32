"""Split, class weights, scaling, metrics and correlation on built frames."""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tessera.operators.correlation import correlation_matrix, rank_correlations
from tessera.operators.ml.metrics import binary_metrics
from tessera.operators.ml.prepare import Scaler, balanced_class_weights, positive_class_weight
from tessera.operators.ml.split import stratified_split, split_quotas


def labelled(spark, negatives: int, positives: int):
    rows = [(i, 0) for i in range(negatives)] + [(negatives + i, 1) for i in range(positives)]
    return spark.createDataFrame(rows, "id long, Class int")


def test_quotas_follow_largest_remainder():
    assert split_quotas({0: 90, 1: 10}, 0.2) == {0: 18, 1: 2}
    assert split_quotas({0: 7, 1: 3}, 0.25) == {0: 2, 1: 1}
    with pytest.raises(ValueError):
        split_quotas({0: 10, 1: 1}, 0.2)


def test_split_has_exact_quotas_and_ignores_partitioning(spark):
    df = labelled(spark, 90, 10)
    split = stratified_split(df, "Class", "id")
    counts = {(r.Class, r.split): r["count"] for r in split.groupBy("Class", "split").count().collect()}
    assert counts == {(0, "test"): 18, (0, "train"): 72, (1, "test"): 2, (1, "train"): 8}
    again = stratified_split(df.repartition(3).orderBy(F.rand(1)), "Class", "id")
    assert {(r.id, r.split) for r in split.collect()} == {(r.id, r.split) for r in again.collect()}


def test_split_tests_the_smallest_hashes_without_moving_rows(spark):
    df = labelled(spark, 9000, 11)
    split = stratified_split(df, "Class", "id")
    assert "Exchange" not in split._jdf.queryExecution().executedPlan().toString()
    expected = set()
    for label, quota in split_quotas({0: 9000, 1: 11}, 0.2).items():
        ids = [r.id for r in df.where(F.col("Class") == label).collect()]
        expected |= set(sorted(ids, key=lambda i: hashlib.md5(f"42:{i}".encode()).hexdigest())[:quota])
    assert {r.id for r in split.where("split = 'test'").collect()} == expected


def test_class_weights(spark):
    train = labelled(spark, 8, 2)
    row = positive_class_weight(train, "Class").first()
    assert (row.train_negatives, row.train_positives, row.scale_pos_weight) == (8, 2, 4.0)
    weights = {r.Class: r.weight for r in balanced_class_weights(train, "Class").collect()}
    assert weights == {0: 0.625, 1: 2.5}


def test_scaler_uses_population_deviation(spark):
    df = spark.createDataFrame([(1.0, 5.0), (3.0, 5.0), (None, 5.0)], "a double, c double")
    scaler = Scaler.fit(df, ["a", "c"])
    out = scaler.transform(df, []).collect()
    assert [(r.a, r.c) for r in out] == [(-1.0, 0.0), (1.0, 0.0), (None, 0.0)]


def test_metrics_without_positive_predictions(spark):
    df = spark.createDataFrame([(1, 0), (0, 0)], "y int, p int")
    row = binary_metrics(df, "y", "p").first()
    assert (row.precision, row.recall, row.f1, row.tp, row.fn, row.tn) == (0.0, 0.0, 0.0, 0, 1, 1)


def test_pairwise_complete_correlation(spark):
    df = spark.createDataFrame([(1.0, 1.0, 4.0), (2.0, 3.0, 4.0), (3.0, 2.0, 4.0),
                                (None, 9.0, 4.0)], "a double, b double, k double")
    r = {(x.col_a, x.col_b): x.r for x in correlation_matrix(df, ["a", "b", "k"]).collect()}
    assert r[("a", "b")] == pytest.approx(0.5)
    assert r[("a", "a")] == 1.0 and r[("k", "a")] is None and r[("k", "k")] is None


def test_correlation_matches_pandas(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(400, 4))
    x[:, 1] += 0.8 * x[:, 0]
    x[rng.random((400, 4)) < 0.1] = np.nan
    pdf = pd.DataFrame(x, columns=["a", "b", "c", "d"])
    df = spark.createDataFrame(pdf.astype(object).where(pdf.notna(), None),
                               "a double, b double, c double, d double")
    got = {(r.col_a, r.col_b): r.r for r in correlation_matrix(df, list("abcd")).collect()}
    expected = pdf.corr()
    for (a, b), v in got.items():
        assert v == pytest.approx(expected.loc[a, b], abs=1e-9)


def test_ranking_puts_null_last_and_breaks_ties_by_name(spark):
    m = spark.createDataFrame([("x", "T", 0.5), ("y", "T", -0.9), ("z", "T", None), ("T", "T", 1.0)],
                              "col_a string, col_b string, r double")
    signed = [r.feature for r in rank_correlations(m, "T").orderBy("position").collect()]
    assert signed == ["T", "x", "y", "z"]
    strength = [r.feature for r in rank_correlations(m, "T", absolute=True, include_target=False)
                .orderBy("position").collect()]
    assert strength == ["y", "x", "z"]


def test_ingest_quarantines_bad_rows(spark):
    from tessera.plans.fraud import FEATURES, ingest_transactions
    # Made-up transactions: a repeated id, a NULL id, a bad label and a NaN feature.
    cols = ["id"] + FEATURES + ["Class"]
    def row(i, label, v1=0.5):
        return tuple([i, v1] + [0.0] * (len(FEATURES) - 1) + [label])
    data = [row(1, 0), row(2, 1, float("nan")), row(3, 0), row(3, 1), row(None, 0), row(4, 7)]
    df = spark.createDataFrame(data, ", ".join(
        f"{c} {'long' if c == 'id' else 'int' if c == 'Class' else 'double'}" for c in cols))
    valid, bad = ingest_transactions(df)
    assert sorted(r.id for r in valid.collect()) == [1, 2]
    assert valid.where("id = 2").first().V1 is None
    reasons = sorted(((r.id, r.reason) for r in bad.collect()),
                     key=lambda t: (t[0] is None, t[0] or 0))
    assert reasons == [(3, "id occurs more than once"), (3, "id occurs more than once"),
                       (4, "Class is not 0 or 1"), (None, "id is NULL")]
