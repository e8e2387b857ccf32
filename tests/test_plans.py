"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

from pyspark.sql import functions as F

from tessera.operators.ranking import top_k_per_group
from tessera.plans.permits import RAW_TABLE, clean_permits, latest_permit_records
from tessera.plans.prices import PRICES_TABLE, permits_lead_prices, prices_long, region_price_growth
from tessera.sources.tables import read_table

from .conftest import folder


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_staging_prunes_columns_and_combines_before_the_shuffle(spark):
    raw = read_table(spark, folder("sf0.001"), RAW_TABLE)
    text = clean_permits(raw)._jdf.queryExecution().executedPlan().toString()
    assert "Description_Of_Work" not in text.split("ReadSchema")[1].split("\n")[0]
    # keep-last is a partial aggregation before the exchange, not a window
    assert "partial_max_by" in text and "Window" not in text


def test_latest_records_do_not_use_a_window(spark):
    raw = read_table(spark, folder("sf0.001"), RAW_TABLE)
    assert "Window" not in plan(latest_permit_records(raw))


def test_top_k_inserts_a_group_limit(spark):
    df = spark.range(100).select((F.col("id") % 5).alias("g"), F.col("id").alias("v"))
    ranked = top_k_per_group(df, ["g"], [F.col("v").desc()], "r", 3)
    ranked.collect()
    assert "WindowGroupLimit" in ranked._jdf.queryExecution().executedPlan().toString()


def test_price_reshape_is_narrow(spark):
    wide = read_table(spark, folder("sf0.001"), PRICES_TABLE)
    assert "Exchange" not in plan(prices_long(wide))


def test_year_filter_is_a_range_on_the_column(spark):
    staging = spark.createDataFrame([], "permit_issued_date timestamp_ntz")
    from tessera.operators.cleaning import filter_years
    text = filter_years(staging, "permit_issued_date", 2023, 2025)._jdf.queryExecution() \
        .optimizedPlan().toString()
    assert "year(" not in text and "2026-01-01" in text


def test_fact_joins_are_not_forced_to_broadcast(spark):
    from tessera.plans.warehouse import warehouse_frames
    raw = read_table(spark, folder("sf0.001"), RAW_TABLE)
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        fact = warehouse_frames(raw)["fact_permits"]
        text = fact._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    # Only the bounded id-offset tables are broadcast by hint; every dimension
    # lookup is left to the size threshold, so with it off they all shuffle.
    lookups = text.count("SortMergeJoin") + text.count("ShuffledHashJoin")
    assert lookups >= 4


def test_lagged_pairs_stay_with_their_region(spark):
    staging = clean_permits(read_table(spark, folder("sf0.001"), RAW_TABLE))
    growth = region_price_growth(read_table(spark, folder("sf0.001"), PRICES_TABLE))
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # As with a staging too large for Spark to expect few monthly totals.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan(permits_lead_prices(staging, growth))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    pairs = text.split("Generate explode")[0]
    assert "BroadcastHashJoin" in pairs and "Exchange" not in pairs.split("BroadcastHashJoin")[0] + pairs.split("BroadcastHashJoin")[1]
