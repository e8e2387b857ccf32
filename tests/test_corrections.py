"""Small cases with hand-worked results; all rows are made up for the test."""

import datetime as dt
import io
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tessera.functions.dates import parse_timestamp
from tessera.operators.conform import conform_types
from tessera.operators.correlation import correlation_matrix
from tessera.plans import fraud, permit_reports, warehouse
from tessera.plans.handoff import ingest_price_workbooks
from tessera.plans.permits import permit_sequence
from tessera.sources.workbooks import export_workbooks
from tessera.sources.xlsx import read_workbook, write_workbook
from tests.conftest import folder


def test_a_changed_record_of_a_known_id_is_kept(spark):
    schema = "OBJECTID long, stage string, note string"
    base = spark.createDataFrame([(1, "a", None), (2, None, "a")], schema)
    later = spark.createDataFrame([(1, "a", None), (1, "b", None), (2, "a", None), (3, "a", "a")], schema)
    rows = permit_sequence(base, later).where("export_position = 1").select("OBJECTID", "stage").collect()
    assert sorted(map(tuple, rows)) == [(1, "b"), (2, "a"), (3, "a")]


def test_workbook_text_survives(spark):
    texts = ["a\rb", "a\nb\tc", "\x00\x07\x1f", "_x0041_", "_x", "<&>", " é "]
    out = io.BytesIO()
    write_workbook(out, ["t"], [[t] for t in texts])
    assert [r[0] for r in read_workbook(out.getvalue())][1:] == texts


def test_missing_dates_are_empty_cells_and_export_runs_once(spark, scratch_dir):
    rows = spark.createDataFrame([(1, dt.datetime(2020, 1, 2)), (2, None)], "id long, at timestamp_ntz")
    manifest = export_workbooks(rows, os.path.join(scratch_dir, "dates"), None, ["id"])
    path = manifest.first()["path"]
    written = os.stat(path).st_mtime_ns
    assert manifest.count() == 1 and os.stat(path).st_mtime_ns == written
    with open(path, "rb") as book:
        found = sorted(r[:2] + [None] * (2 - len(r)) for r in list(read_workbook(book.read()))[1:])
    assert found == [[1, dt.datetime(2020, 1, 2)], [2, None]]


def test_reports_keep_to_their_own_folder(spark):
    report = lambda: sorted(map(tuple, permit_reports.run_top_neighborhoods_by_dwelling(spark, folder("sf0.001")).collect()), key=str)
    before = report()
    warehouse.run_location_dim(spark, folder("odd")).count()
    assert before and report() == before


def test_an_orphan_in_the_stored_fact_table_is_reported(spark):
    tables = warehouse.warehouse_tables(spark, folder("sf0.001"))
    assert warehouse.stored_key_violations(tables).isEmpty()
    fact = tables["fact_permits"]
    orphan = fact.limit(1).withColumn("location_id", F.lit(-5).cast("int"))
    found = warehouse.stored_key_violations({**tables, "fact_permits": fact.union(orphan)}).collect()
    assert [r["violated_column"] for r in found] == ["location_id"]


def test_correlation_survives_an_outlier_outside_the_pair(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(500, 3))
    x[:, 1] += x[:, 0]
    x[7] = [-1e9, np.nan, 0.0]
    x[:, 2] = 1e8 + x[:, 2]
    pdf = pd.DataFrame(x, columns=list("abc")).assign(k=0.1)
    df = spark.createDataFrame(pdf).repartition(5)
    got = {(r.col_a, r.col_b): r.r for r in correlation_matrix(df, list("abck")).collect()}
    expected = pdf[pdf.b.notna()].corr()
    for other in "bc":
        assert got[("b", other)] == pytest.approx(expected.loc["b", other], abs=1e-7)
    assert got[("a", "b")] == got[("b", "a")] == pytest.approx(expected.loc["a", "b"], abs=1e-9)
    assert all(got[(c, "k")] is None and got[("k", c)] is None for c in "abck")


def test_correlation_of_no_rows_or_infinite_values_is_null(spark):
    empty = spark.createDataFrame([], "a double, b double")
    assert [r.r for r in correlation_matrix(empty, ["a", "b"]).collect()] == [None] * 4
    infinite = spark.createDataFrame([(1.0, 1.0), (float("inf"), 2.0), (3.0, 5.0)], "a double, b double")
    got = {(r.col_a, r.col_b): r.r for r in correlation_matrix(infinite, ["a", "b"]).collect()}
    assert got == {("a", "a"): None, ("a", "b"): None, ("b", "a"): None, ("b", "b"): 1.0}


def test_parsing_keeps_the_time_of_day_of_timestamps(spark):
    at = dt.datetime(2020, 1, 2, 13, 14, 15, 250000)
    row = spark.createDataFrame([(at, at.date(), "2020-01-02 13:14:15", None)],
                                "a timestamp_ntz, b date, c string, d timestamp_ntz")
    parsed = row.select(*[parse_timestamp(c).alias(c) for c in row.columns]).first()
    assert tuple(parsed) == (at, dt.datetime(2020, 1, 2), at.replace(microsecond=0), None)


def test_lenient_conformance_moves_numbers_into_range(spark):
    df = spark.createDataFrame([("12345", 1e12, "ab"), ("-12345", -1e12, None), ("7.126", 5.0, "c"), ("x", None, "")],
                               "d string, i double, t string")
    got = conform_types(df, {"d": "decimal(5,2)", "i": "int", "t": "varchar(1)"}, lenient=True).collect()
    assert [(None if r.d is None else str(r.d), r.i, r.t) for r in got] == [
        ("999.99", 2**31 - 1, "a"), ("-999.99", -2**31, None), ("7.13", 5, "c"), (None, None, "")]


def test_price_workbooks_keep_the_months_of_every_file(spark, scratch_dir):
    out = os.path.join(scratch_dir, "months")
    for name, rows in {"old": "Region string, January_2012 double", "new": "Region string, January_2012 double, "
                       "February_2012 double"}.items():
        values = (name, 1.0, 2.0)[:len(rows.split(","))]
        export_workbooks(spark.createDataFrame([values], rows), out, None, ["Region"], prefix=name)
    got = ingest_price_workbooks(spark, out).orderBy("Region").select("Region", "January_2012", "February_2012")
    assert [tuple(r) for r in got.collect()] == [("new", 1.0, 2.0), ("old", 1.0, None)]


def test_fraud_jobs_read_a_csv_export(spark, scratch_dir):
    source = fraud.transactions(spark, folder("sf0.001"))
    path = os.path.join(scratch_dir, "export.csv")
    source.select(*reversed(source.columns)).write.option("header", True).csv(path)
    read = fraud.transactions(spark, path)
    assert read.schema == source.schema
    assert read.exceptAll(source).count() == 0 and source.exceptAll(read).count() == 0
    assert fraud.run_target_correlation(spark, path).count() == 30
