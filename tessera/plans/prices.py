"""Median sale prices: wide region-by-month table to long form, and reports.

The wide table has a ``Region`` column and one column per month headed like
``January_2012``.  The long form has one row per region and month:
``(Region, Date, Price $, Year)``; a header that is not a month keeps its rows
with NULL ``Date`` and ``Year``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.casts import nan_to_null
from tessera.functions.dates import MONTH_HEADER_FORMATS, parse_timestamp
from tessera.operators.aggregates import pearson
from tessera.operators.profiling import null_counts
from tessera.operators.ranking import top_k_per_group
from tessera.operators.reshape import melt
from tessera.plans.permits import ISSUED_FROM_YEAR, RAW_TABLE, clean_permits
from tessera.sources.tables import read_table

PRICES_TABLE = "median_sale_prices"
PRICE = "Price $"


def prices_long(wide: DataFrame, region: str = "Region") -> DataFrame:
    """Unpivot month columns into rows; NULL cells are kept, NaN becomes NULL."""
    long = melt(wide, [region], "Date", PRICE, value_type="double")
    date = parse_timestamp(F.col("Date"), MONTH_HEADER_FORMATS)
    return long.select(
        F.col(region).alias("Region"), date.alias("Date"),
        nan_to_null(F.col(f"`{PRICE}`")).alias(PRICE),
        F.year(date).cast("int").alias("Year"))


def month_columns(wide: DataFrame, region: str = "Region") -> dict[tuple[int, int], str]:
    """The month columns of the wide table by (year, month); other columns are left out."""
    headers = [c for c in wide.columns if c != region]
    if not headers:
        return {}
    dates = wide.sparkSession.range(1).select(*[parse_timestamp(F.lit(c), MONTH_HEADER_FORMATS).alias(f"m{i}") for i, c in enumerate(headers)]).first()
    return {(date.year, date.month): c for c, date in zip(headers, dates) if date is not None}


def region_price_growth(wide: DataFrame, region: str = "Region") -> DataFrame:
    """Each region's monthly price beside that of the same month a year earlier, and the growth.

    Months are matched by calendar distance, so a gap stays a gap.  A month without a
    price in either year is absent, and growth from a price of 0 is NULL.  Both months
    stand in one row of the wide table, so only removing its repeated rows shuffles.
    """
    months = month_columns(wide, region)
    price = lambda c: nan_to_null(F.col(f"`{c}`").cast("double"))
    once = wide.groupBy(F.col(region).alias("Region")).agg(*[F.max(price(c)).alias(c) for c in months.values()])
    pairs = [F.struct(F.lit(f"{year:04d}-{month:02d}-01 00:00:00").cast("timestamp_ntz").alias("Date"), F.col(f"`{c}`").alias("price"),
                      F.col(f"`{months[year - 1, month]}`").alias("price_year_before"))
             for (year, month), c in months.items() if (year - 1, month) in months]
    kind = "array<struct<Date:timestamp_ntz,price:double,price_year_before:double>>"
    both = once.select("Region", F.inline(F.array(*pairs).cast(kind))).where("price IS NOT NULL AND price_year_before IS NOT NULL")
    return both.withColumn("growth", F.try_divide("price", "price_year_before") - 1)


def permits_lead_prices(staging: DataFrame, growth: DataFrame, longest: int = 24) -> DataFrame:
    """How strongly each region's price growth follows the units permitted 0 to ``longest`` months earlier.

    Months without permits count 0 units; growth whose earlier month lies before the
    first staged year has no pair.  The correlation is NULL where either side does not
    vary.  Only the monthly totals, one row a month, are joined.  They go to every task,
    so the pairs, ``longest`` times as many as the prices, stay where their region is.
    """
    number = lambda date: F.year(date) * 12 + F.month(date)
    monthly = staging.groupBy(number("permit_issued_date").alias("month")).agg(F.sum("new_units_permitted").alias("units"))
    lagged = growth.select("Region", "growth", number("Date").alias("_now"), F.explode(F.sequence(F.lit(0), F.lit(longest))).alias("lag_months"))
    paired = lagged.withColumn("month", F.col("_now") - F.col("lag_months")).join(F.broadcast(monthly), "month", "left")
    units = F.when(F.col("month") > ISSUED_FROM_YEAR * 12, F.coalesce("units", F.lit(0)))
    return paired.groupBy("Region", "lag_months").agg(
        F.count_if(units.isNotNull() & F.col("growth").isNotNull()).alias("months"), pearson(units, F.col("growth")).alias("correlation"))


def region_year_price_totals(long: DataFrame) -> DataFrame:
    """Per (Region, Year): sum and count of present prices, and all month rows."""
    price = F.col(f"`{PRICE}`")
    return long.groupBy("Region", "Year").agg(
        F.sum(price).alias("price_sum"),
        F.count(price).alias("price_months"),
        F.count(F.lit(1)).alias("month_rows"))


def top_priced_regions_by_year(totals: DataFrame, k: int = 3) -> DataFrame:
    """Within each year, the regions with the highest average monthly price."""
    priced = totals.where(F.col("price_months") > 0).select(
        "Year", "Region", (F.col("price_sum") / F.col("price_months")).alias("avg_price"))
    ranked = top_k_per_group(priced, ["Year"], [F.col("avg_price").desc()], "price_rank", k)
    return ranked.select("Year", "Region", "avg_price",
                         F.col("price_rank").cast("int").alias("price_rank")).orderBy(
        F.col("Year").asc_nulls_first(), "price_rank", "Region")


# -- jobs ------------------------------------------------------------------

def run_prices_long(spark: SparkSession, folder: str) -> DataFrame:
    """The wide median-price table as one row per region and month."""
    return prices_long(read_table(spark, folder, PRICES_TABLE))


def run_region_year_price_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Sum and count of monthly prices per region and year."""
    return region_year_price_totals(prices_long(read_table(spark, folder, PRICES_TABLE)))


def run_top_priced_regions_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Top three regions by average monthly price within each year."""
    totals = region_year_price_totals(prices_long(read_table(spark, folder, PRICES_TABLE)))
    return top_priced_regions_by_year(totals)


def run_price_null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Missing cells per column of the wide median-price table."""
    return null_counts(read_table(spark, folder, PRICES_TABLE))


def run_region_price_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Year-over-year growth of each region's monthly median sale price."""
    return region_price_growth(read_table(spark, folder, PRICES_TABLE))


def run_permits_lead_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Correlation of price growth with the units permitted up to two years earlier, per region."""
    return permits_lead_prices(clean_permits(read_table(spark, folder, RAW_TABLE)), region_price_growth(read_table(spark, folder, PRICES_TABLE)))
