"""Staging rules on raw rows derived here from the odd table."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from tessera.plans.permits import clean_permits, incremental_permit_load, merge_permit_exports
from tessera.sources.tables import read_table

from .conftest import folder


def two_records(spark):
    """Two records of one made-up permit number, the later one issued earlier."""
    raw = read_table(spark, folder("odd"), "building_permits").limit(2).cache()
    ids = [r.OBJECTID for r in raw.select("OBJECTID").collect()]
    first = raw.where(F.col("OBJECTID") == ids[0]).withColumns({
        "OBJECTID": F.lit(10).cast("bigint"), "Permit_Number": F.lit(999).cast("bigint"),
        "Issued_Date": F.lit("2020-03-01"), "Permit_Stage": F.lit("first")})
    second = raw.where(F.col("OBJECTID") == ids[1]).withColumns({
        "OBJECTID": F.lit(20).cast("bigint"), "Permit_Number": F.lit(999).cast("bigint"),
        "Issued_Date": F.lit("6/1/2015"), "Permit_Stage": F.lit("second")})
    return first, second


def test_last_record_in_file_order_wins_not_the_latest_date(spark):
    first, second = two_records(spark)
    out = clean_permits(first.unionByName(second)).collect()
    assert [(r.permit_number, r.permit_stage) for r in out] == [(999, "second")]


def test_year_filter_runs_before_keep_last(spark):
    first, second = two_records(spark)
    old = second.withColumn("Issued_Date", F.lit("2010-01-01"))
    out = clean_permits(first.unionByName(old)).collect()
    assert [r.permit_stage for r in out] == ["first"]


def test_copy_in_later_export_does_not_override_a_revision(spark):
    first, second = two_records(spark)
    merged = merge_permit_exports(first.unionByName(second), first).collect()
    assert [r.permit_stage for r in merged] == ["second"]
    revision = first.withColumns({"OBJECTID": F.lit(30).cast("bigint"),
                                  "Permit_Stage": F.lit("third")})
    merged = merge_permit_exports(first.unionByName(second), revision).collect()
    assert [r.permit_stage for r in merged] == ["third"]


def test_incremental_load_ignores_revisions_of_staged_permits(spark):
    first, second = two_records(spark)
    existing = clean_permits(first)
    incoming = clean_permits(second.withColumn("Permit_Stage", F.lit("newer")))
    assert incremental_permit_load(existing, incoming).count() == 0
    fresh = clean_permits(second.withColumn("Permit_Number", F.lit(1000).cast("bigint")))
    assert incremental_permit_load(existing, fresh).count() == 1


def test_generated_methods_are_small_enough_for_the_jvm_to_compile(spark, capsys):
    first, later = (read_table(spark, folder("odd"), table) for table in ("building_permits", "permit_updates"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        merge_permit_exports(first, later).explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:\s*(\d+)", capsys.readouterr().out)]
    # The JVM interprets methods of more than 8,000 bytes.
    assert sizes and max(sizes) <= 8000
