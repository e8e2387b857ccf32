"""CSV files with bad lines, and scores of a stream that stops, resumes and starts over; transactions are made up or invented."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tessera.plans import fraud
from tessera.sources.warehouse import Warehouse
from tessera.streaming.fraud_stream import run_stream_fraud_scores

from .conftest import folder

HEADER = ",".join(f.name for f in fraud.TRANSACTION_SCHEMA.fields)


def line(number, label="0", v1="1.5", amount="9.99"):
    return f"{number},{v1},{','.join(['0.25'] * 27)},{amount},{label}"


def test_every_line_is_a_row_or_quarantined(spark, scratch_dir):
    good = [line(1), line(2, "1", v1="", amount="NaN"), line(3, v1="-1e-3"), line(" 4 "), line(5, v1='"2.5"')]
    bad = {line(6, v1="abc"): "V1 is not of type double", line(7) + ",8": "not 31 fields", "8,1,2": "not 31 fields", line(""): "id is NULL",
           line(9): "id occurs more than once", line(9, v1="3"): "id occurs more than once", line(10, "2"): "Class is not 0 or 1",
           line(11, ""): "Class is not 0 or 1", line("12.5"): "id is not of type bigint", "": "not 31 fields", line(13, "x"): "Class is not of type int"}
    lines = [*good, *bad]
    path = f"{scratch_dir}/lines"
    os.makedirs(path)
    for i in range(3):
        with open(f"{path}/{i}.csv", "w") as out:
            out.write("\n".join([HEADER, *lines[i::3]]) + "\n")
    typed = fraud.run_ingest_transactions_csv(spark, path)
    assert typed.schema == fraud.TRANSACTION_SCHEMA
    rows = {r.id: r for r in typed.collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5] and (rows[2].V1, rows[2].Amount, rows[3].V1, rows[5].V1) == (None, None, -0.001, 2.5)
    quarantine = Warehouse(spark, "fraud_csv").read("transactions_quarantine").collect()
    assert {r.line: r.reason for r in quarantine} == bad and len(quarantine) + len(rows) == len(lines)


def test_a_loaded_export_serves_the_fraud_jobs(spark, scratch_dir):
    source = fraud.transactions(spark, folder("odd"))
    path = f"{scratch_dir}/whole"
    source.repartition(4).write.option("header", True).csv(path)
    loaded = fraud.run_ingest_transactions_csv(spark, path)
    assert loaded.exceptAll(source).count() == 0 and loaded.count() == fraud.ingest_transactions(source)[0].count()
    place = Warehouse(spark, "fraud_csv").location("transactions_typed")
    assert fraud.run_transaction_null_counts(spark, os.path.dirname(place.removeprefix("file:"))).count() == 31


def test_stream_scores_once_resumes_and_starts_over(spark, scratch_dir):
    source = fraud.transactions(spark, folder("sf0.01"))
    root, table = f"{scratch_dir}/arriving", f"{scratch_dir}/arriving/card_transactions.parquet"
    early = source.where("id % 3 > 0")
    early.repartition(3).write.parquet(table)
    run = lambda: run_stream_fraud_scores(spark, root, f"{scratch_dir}/wh", "scores_check")
    first = {r.id: r for r in run().collect()}
    assert len(first) == early.count() == run().count()
    source.where("id % 3 = 0").repartition(2).write.mode("append").parquet(table)
    both = {r.id: r for r in run().collect()}
    assert len(both) == source.count() and all(both[i] == r for i, r in first.items())
    labels = {r.id: r.Class for r in source.select("id", "Class").collect()}
    hits = sum(r.prediction and labels[i] for i, r in both.items())
    assert 2 * hits / (sum(r.prediction for r in both.values()) + sum(labels.values())) > 0.5
    assert all(0 <= r.fraud_probability <= 1 and r.prediction == (r.fraud_probability >= 0.5) for r in both.values())
    early.limit(400).write.mode("overwrite").parquet(table)
    assert run().count() == 400


def test_alert_thresholds(spark):
    rows = [(0.29, 1, 10.0), (0.57, 0, 5.0), (0.5, 1, None), (1.0, 1, 2.5), (0.0, 0, 1.0), (0.004, 1, 7.0), (0.99, 1, float("nan"))]
    got = {r.threshold_percent: r for r in fraud.alert_thresholds(spark.createDataFrame(rows, "fraud_probability double, label int, money double")).collect()}
    for percent, r in got.items():
        reached = [x for x in rows if x[0] >= percent / 100]
        caught = [x for x in reached if x[1]]
        money = sum(x[2] for x in caught if x[2] is not None and x[2] == x[2])
        assert tuple(r)[1:] == (len(reached), len(caught), len(caught) / len(reached) if reached else 0.0, len(caught) / 5, money)
    assert sorted(got) == list(range(1, 100)) and (got[29].alerts, got[30].alerts) == (5, 4)


def test_thresholds_agree_with_the_predictions(spark):
    path = folder("sf0.01")
    half = fraud.run_fraud_alert_thresholds(spark, path).where("threshold_percent = 50").first()
    predicted = fraud.run_logistic_regression(spark, path).where("prediction = 1")
    assert (half.alerts, half.frauds_caught) == (predicted.count(), predicted.where("Class = 1").count())
