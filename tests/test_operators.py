"""Edge cases of the generic operators, on small frames built here."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tessera.functions.dates import MONTH_HEADER_FORMATS, PERMIT_DATE_FORMATS, parse_timestamp
from tessera.functions.names import normalize_header
from tessera.operators.cleaning import (
    cast_identifier, cast_nullable_int, dedupe_keep_last, filter_like, flag_mismatch,
)
from tessera.operators.ranking import top_k_per_group
from tessera.operators.relational import (
    assign_dense_ids, distinct_rows, foreign_key_violations, insert_ignore, key_violations,
    number_within,
)
from tessera.operators.reshape import melt


def test_header_rule_keeps_the_spaced_condo_spelling():
    assert normalize_header(" Condo Parcel or Plat (Y/N)") == "condo_parcel_or_plat_ y_n "
    assert normalize_header("Condo_Parcel_or_Plat_Y_N") == "condo_parcel_or_plat_y_n"


def test_mismatch_flag_counts_missing_operands(spark):
    df = spark.createDataFrame([(2, 3, 1), (3, 3, 1), (None, 3, 1), (2, None, 1)],
                               "net long, new long, dem long")
    out = flag_mismatch(df, "net", "new", "dem", "m").select("m").collect()
    assert [r.m for r in out] == [False, True, True, True]


def test_whole_number_cast_rejects_fractions(spark):
    ok = spark.createDataFrame([(2.0,), (float("nan"),), (None,)], "x double")
    assert [r.x for r in cast_nullable_int(ok, ["x"]).collect()] == [2, None, None]
    bad = spark.createDataFrame([(2.5,)], "x double")
    with pytest.raises(Exception, match="not a whole number"):
        cast_nullable_int(bad, ["x"]).collect()


def test_identifier_text_has_digits_only(spark):
    df = spark.createDataFrame([(530330001001000.0, "007")], "a double, b string")
    row = cast_identifier(df, ["a", "b"]).first()
    assert (row.a, row.b) == ("530330001001000", "007")


def test_date_parsing_layouts_and_junk(spark):
    df = spark.createDataFrame([("2022-01-05",), ("1/5/2019",), ("2014-05-15 00:00:00",),
                                ("2/30/2019",), ("TBD",), ("",), (None,)], "s string")
    out = [r.t for r in df.select(parse_timestamp("s", PERMIT_DATE_FORMATS).alias("t")).collect()]
    assert [None if t is None else t.strftime("%Y-%m-%d") for t in out] == [
        "2022-01-05", "2019-01-05", "2014-05-15", None, None, None, None]
    months = spark.createDataFrame([("January_2012",), ("January 2012",), ("junk",)], "s string")
    got = [r.t for r in months.select(parse_timestamp("s", MONTH_HEADER_FORMATS).alias("t")).collect()]
    assert [None if t is None else t.strftime("%Y-%m-%d") for t in got] == [
        "2012-01-01", "2012-01-01", None]


def test_keep_last_per_key_with_null_key(spark):
    df = spark.createDataFrame(
        [(1, 10, "a"), (2, 10, "b"), (3, None, "c"), (4, None, "d"), (5, 11, "e"), (5, 11, "e")],
        "o long, k long, v string")
    out = {(r.k, r.v) for r in dedupe_keep_last(df, ["k"], "o").collect()}
    assert out == {(10, "b"), (None, "d"), (11, "e")}


def test_keep_last_survives_repartitioning(spark):
    df = spark.range(0, 2000).select(F.col("id").alias("o"), (F.col("id") % 37).alias("k"),
                                     F.col("id").cast("string").alias("v"))
    a = {tuple(r) for r in dedupe_keep_last(df, ["k"], "o").collect()}
    b = {tuple(r) for r in dedupe_keep_last(df.repartition(7), ["k"], "o").collect()}
    assert a == b and len(a) == 37


def test_like_is_whole_value_and_case_insensitive(spark):
    df = spark.createDataFrame([("C",), ("c",), ("C1",), ("NC",), (None,), ("C ",)], "z string")
    assert sorted(r.z for r in filter_like(df, "z", "c").collect()) == ["C", "c"]


def test_distinct_folds_case_and_accents(spark):
    df = spark.createDataFrame([("a",), ("A",), ("á",), ("a ",), (None,), (None,)], "x string")
    out = sorted((r.x for r in distinct_rows(df, ["x"]).collect()), key=lambda v: (v is None, v))
    assert out == ["A", "a ", None]


def test_dense_ids_are_one_to_n_and_stable(spark):
    df = spark.range(0, 500).select(F.col("id").cast("string").alias("t"), F.col("id").alias("n"))
    ids = assign_dense_ids(df, "id", ["t", "n"], ["t"])
    got = {r.t: r.id for r in ids.collect()}
    again = {r.t: r.id for r in assign_dense_ids(df.repartition(5), "id", ["t", "n"], ["t"]).collect()}
    assert sorted(got.values()) == list(range(1, 501))
    assert got == again


def test_number_within_groups(spark):
    df = spark.range(0, 300).select(
        F.when(F.col("id") % 3 > 0, F.col("id") % 3).alias("g"), F.col("id").alias("k"))
    out = number_within(df, "n", ["g"], ["k"]).collect()
    by_group: dict[int, list[int]] = {}
    for r in out:
        by_group.setdefault(r.g, []).append(r.n)
    assert all(sorted(v) == list(range(1, 101)) for v in by_group.values())


def test_unique_key_exempts_tuples_with_null(spark):
    df = spark.createDataFrame([("LR1", None), ("LR1", None), ("LR1", "LR1"), ("lr1", "LR1")],
                               "p string, r string")
    unique = key_violations(df, ["p", "r"], primary=False).collect()
    assert [(r.p, r.r, r.rows) for r in unique] == [("LR1", "LR1", 2)]
    primary = key_violations(df, ["p", "r"], primary=True).collect()
    assert len(primary) == 2


def test_foreign_keys_and_insert_ignore(spark):
    child = spark.createDataFrame([(1, 10), (2, 99), (3, None)], "pk long, fk long")
    parent = spark.createDataFrame([(10,)], "id long")
    assert [r.pk for r in foreign_key_violations(child, parent, "fk", "id", ["pk"]).collect()] == [2]
    target = spark.createDataFrame([(1, "a"), (None, "n")], "k long, v string")
    incoming = spark.createDataFrame([(1, "b"), (2, "c"), (None, "m")], "k long, v string")
    new = insert_ignore(target, incoming, ["k"])
    assert [(r.k, r.v) for r in new.collect()] == [(2, "c")]
    assert insert_ignore(target.unionByName(new), incoming, ["k"]).count() == 0


def test_rank_ties_share_and_skip(spark):
    df = spark.createDataFrame([("g", "a", 9), ("g", "b", 7), ("g", "c", 5), ("g", "d", 5),
                                ("g", "e", 1)], "g string, n string, t long")
    out = top_k_per_group(df, ["g"], [F.col("t").desc()], "rank", 3).orderBy("n").collect()
    assert [(r.n, r.rank) for r in out] == [("a", 1), ("b", 2), ("c", 3), ("d", 3)]


def test_melt_keeps_null_cells(spark):
    df = spark.createDataFrame([("r1", 1.0, None), ("r2", 2.0, 3.0)], "Region string, a double, b double")
    assert melt(df, ["Region"], "Date", "v").count() == 4


def test_conform_types_strict_and_lenient(spark):
    from tessera.operators.conform import conform_types, drop_sparse_columns
    df = spark.createDataFrame([("Yes", 1234.567), ("N", 1.0)], "f string, x double")
    lenient = conform_types(df, {"f": "char(1)", "x": "decimal(5,2)"}, lenient=True).collect()
    assert [(r.f, None if r.x is None else float(r.x)) for r in lenient] == [("Y", 999.99), ("N", 1.0)]
    with pytest.raises(Exception):
        conform_types(df, {"f": "char(1)"}).collect()
    sparse = spark.createDataFrame([(None, 1), (None, 2)], "a string, b long")
    assert drop_sparse_columns(sparse, 1).columns == ["b"]


def test_group_totals_fold_text_and_keep_null_groups(spark):
    from tessera.operators.aggregates import group_size, group_totals
    df = spark.createDataFrame([("A", 1), ("a", None), (None, 3), ("b", None)], "k string, v long")
    out = {r.k: (r.sum_v, r.count_v) for r in group_totals(df, ["k"], ["v"], ["v"]).collect()}
    assert out == {"A": (1, 1), None: (3, 1), "b": (None, 0)}
    assert [(r.k, r.n) for r in group_size(df, ["k"], "n").collect()] == [("A", 1), ("a", 1), ("b", 1)]


def test_sort_month_period_and_confusion_cells(spark):
    import datetime as dt
    from tessera.operators.aggregates import with_month_period, with_year
    from tessera.operators.ml.metrics import confusion_matrix
    from tessera.operators.ranking import sort_rows
    df = spark.createDataFrame([(dt.datetime(2022, 3, 9), 2), (None, 1), (dt.datetime(2021, 12, 1), 3)],
                               "t timestamp_ntz, v long")
    months = [r.m for r in sort_rows(with_month_period(df, "t", "m"), [("m", "asc")]).collect()]
    assert months == [None, "2021-12", "2022-03"]
    assert [r.y for r in sort_rows(with_year(df, "t", "y"), [("y", "desc")]).collect()] == [2022, 2021, None]
    scored = spark.createDataFrame([(1, 1), (0, 1), (0, 0)], "y int, p int")
    cells = {(r.y, r.p): r.n for r in confusion_matrix(scored, "y", "p").collect()}
    assert cells == {(1, 1): 1, (0, 1): 1, (1, 0): 0, (0, 0): 1}


def test_dates_parse_to_their_own_midnight_in_any_session_zone(spark):
    import datetime as dt
    df = spark.createDataFrame([("2018-11-04",), ("11/4/2018",), ("2018-11-04 00:00:00",)], "s string")
    previous = spark.conf.get("spark.sql.session.timeZone")
    # A zone where clocks skipped from midnight to 01:00 on that day.
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        out = [r.t for r in df.select(parse_timestamp("s").alias("t")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert out == [dt.datetime(2018, 11, 4)] * 3
