"""Analytical reports over the permit warehouse.

Grouping and matching compare text up to case and accents, NULL forming its
own group, and each group shows its smallest spelling.  Sums skip NULL and
are NULL when every value is NULL.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.dates import in_years
from tessera.functions.text import equals_ci, fold
from tessera.operators.aggregates import pearson
from tessera.operators.profiling import group_medians
from tessera.operators.ranking import top_k_per_group
from tessera.plans.permits import RAW_TABLE, clean_permits
from tessera.plans.warehouse import KeyViolation, warehouse_frames, warehouse_tables
from tessera.sources.tables import read_table

Tables = Mapping[str, DataFrame]


def _star(tables: Tables, *dims: str) -> DataFrame:
    """Fact rows joined to the named dimensions on their ids."""
    ids = {"location_dim": "location_id", "zoning_dim": "zoning_id",
           "dwelling_unit_dim": "dwelling_unit_id", "permit_type_dim": "permit_type_id",
           "permit_dates": "permit_number"}
    out = tables["fact_permits"]
    for name in dims:
        out = out.join(tables[name], ids[name], "inner")
    return out


def _grouped(df: DataFrame, labels: list[str], aggs: list[Column]) -> DataFrame:
    keys = [fold(F.col(c)).alias("_g_" + c) for c in labels]
    return df.groupBy(*keys).agg(*[F.min(c).alias(c) for c in labels], *aggs)


def top_neighborhoods_by(tables: Tables, dim: str, attribute: str, rank_col: str,
                         k: int = 3) -> DataFrame:
    """Neighborhoods adding the most new units within each ``attribute`` group."""
    star = _star(tables, dim, "location_dim")
    totals = _grouped(star, ["neighborhood", attribute],
                      [F.sum("new_units_permitted").alias("total_new_units")])
    ranked = top_k_per_group(totals, [F.col("_g_" + attribute)],
                             [F.col("total_new_units").desc_nulls_last()], rank_col, k)
    return ranked.select("neighborhood", attribute,
                         F.col("total_new_units").cast("bigint").alias("total_new_units"),
                         F.col(rank_col).cast("int").alias(rank_col)).orderBy(
        F.col(attribute).asc_nulls_first(), rank_col, F.col("neighborhood").asc_nulls_first())


def top_neighborhoods_by_dwelling(tables: Tables, k: int = 3) -> DataFrame:
    """Top ``k`` neighborhoods by new units within each dwelling type."""
    return top_neighborhoods_by(tables, "dwelling_unit_dim", "dwelling_unit_type",
                                "rank_by_type", k)


def top_neighborhoods_by_zoning(tables: Tables, k: int = 3) -> DataFrame:
    """Top ``k`` neighborhoods by new units within each zoning class."""
    return top_neighborhoods_by(tables, "zoning_dim", "zoning_classification",
                                "rank_by_zoning", k)


def commercial_development(tables: Tables, start: int = 2023, end: int = 2025,
                           classification: str = "c") -> DataFrame:
    """New units and permits per neighborhood in commercial zoning, by issue year.

    The zoning and date filters are applied through the joins that carry them
    before the location join, which is the one that shuffles when the
    location dimension is too large to broadcast.
    """
    zoning = tables["zoning_dim"].where(equals_ci("zoning_classification", classification))
    dates = tables["permit_dates"].where(in_years(F.col("issued_date"), start, end))
    kept = (tables["fact_permits"].join(zoning, "zoning_id").join(dates, "permit_number")
            .join(tables["location_dim"], "location_id"))
    totals = _grouped(kept, ["neighborhood"],
                      [F.sum("new_units_permitted").cast("bigint").alias("total_units"),
                       F.count(F.lit(1)).alias("total_permits")])
    return totals.select("neighborhood", "total_units", "total_permits").orderBy(
        F.col("total_units").desc_nulls_last(), F.col("total_permits").desc())


def units_by_zoning_and_dwelling(tables: Tables) -> DataFrame:
    """New units per (zoning classification, dwelling unit type)."""
    star = _star(tables, "zoning_dim", "dwelling_unit_dim")
    totals = _grouped(star, ["zoning_classification", "dwelling_unit_type"],
                      [F.sum("new_units_permitted").cast("bigint").alias("total_new_units")])
    return totals.select("zoning_classification", "dwelling_unit_type",
                         "total_new_units").orderBy(
        F.col("zoning_classification").asc_nulls_first(),
        F.col("total_new_units").desc_nulls_last())


def demolitions_by_zoning(tables: Tables) -> DataFrame:
    """Demolished beside new units per zoning classification, demolitions > 0."""
    star = _star(tables, "zoning_dim")
    totals = _grouped(star, ["zoning_classification"], [
        F.sum("demolished_units_permitted").cast("bigint").alias("total_demolitions"),
        F.sum("new_units_permitted").cast("bigint").alias("total_new_units")])
    return totals.where(F.col("total_demolitions") > 0).select(
        "zoning_classification", "total_demolitions", "total_new_units").orderBy(
        F.col("total_demolitions").desc(), F.col("total_new_units").desc_nulls_last())


def units_by_neighborhood_and_year(tables: Tables) -> DataFrame:
    """New and demolished units and permit counts per neighborhood and issue year.

    Permits without an issue date form their own NULL year.
    """
    star = (tables["fact_permits"].join(tables["permit_dates"], "permit_number")
            .join(tables["location_dim"], "location_id"))
    keyed = star.withColumn("issue_year", F.year("issued_date").cast("int"))
    totals = keyed.groupBy(fold(F.col("neighborhood")).alias("_g"), "issue_year").agg(
        F.min("neighborhood").alias("neighborhood"),
        F.sum("new_units_permitted").cast("bigint").alias("total_new_units"),
        F.sum("demolished_units_permitted").cast("bigint").alias("total_demolitions"),
        F.count(F.lit(1)).alias("permits"))
    return totals.select("neighborhood", "issue_year", "total_new_units", "total_demolitions",
                         "permits").orderBy(F.col("neighborhood").asc_nulls_first(), "issue_year")


def monthly_permit_counts(staging: DataFrame, year: int = 2022) -> DataFrame:
    """Permits issued per month of ``year``; months without permits are absent."""
    issued = staging.where(in_years(F.col("permit_issued_date"), year, year))
    month = F.date_format("permit_issued_date", "yyyy-MM").alias("Year-Month")
    return issued.groupBy(month).agg(F.count(F.lit(1)).alias("permit_count")).orderBy(
        "Year-Month")


def permit_processing_times(staging: DataFrame) -> DataFrame:
    """Median calendar days from application to issue and on to completion, per permit type and issue year."""
    days = staging.select(
        "type_of_permit", F.year("permit_issued_date").cast("int").alias("issue_year"),
        F.date_diff(F.to_date("permit_issued_date"), F.to_date("application_date")).alias("median_days_to_issue"),
        F.date_diff(F.to_date("permit_final_date"), F.to_date("permit_issued_date")).alias("median_days_to_final"))
    medians = group_medians(days, ["type_of_permit", "issue_year"], ["median_days_to_issue", "median_days_to_final"])
    return medians.select("type_of_permit", "issue_year", F.col("rows").alias("permits"), "median_days_to_issue", "median_days_to_final")


#: Stages, in lower case, of permits that will not be built.
ABANDONED_STAGES = ("canceled", "expired", "withdrawn")


def units_under_construction(staging: DataFrame) -> DataFrame:
    """Per neighborhood and month with a permit issued or completed: units started, completed and open at its end.

    A permit adds to the open ones in its issue month and leaves them in the month it is
    completed, so running totals over a neighborhood's months give what is open.  One
    completed before the month of its issue is never open.  Abandoned permits are left out.
    """
    live = staging.where(~F.coalesce(F.lower("permit_stage").isin(*ABANDONED_STAGES), F.lit(False)))
    units, none = F.coalesce("new_units_permitted", F.lit(0)), F.lit(0).cast("bigint")
    issued, final = (F.trunc(F.to_date(c), "month") for c in ("permit_issued_date", "permit_final_date"))
    once_open = F.when(final.isNull() | (final >= issued), 1).otherwise(0).cast("bigint")
    event = lambda month, started, completed, sign: F.struct(
        month.alias("month"), started.alias("started"), completed.alias("completed"),
        (once_open * sign).alias("permits"), (once_open * units * sign).alias("units"))
    events = live.select("neighborhood", F.inline(F.array(event(issued, units, none, 1), event(final, none, units, -1)))).where("month IS NOT NULL")
    months = events.groupBy(fold(F.col("neighborhood")).alias("_g"), "month").agg(
        F.min("neighborhood").alias("neighborhood"), *[F.sum(c).alias(c) for c in ("started", "completed", "permits", "units")])
    place = Window.partitionBy("_g")
    so_far = place.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return months.select(F.min("neighborhood").over(place).alias("neighborhood"), "month",
                         F.col("started").alias("started_units"), F.col("completed").alias("completed_units"),
                         F.sum("permits").over(so_far).alias("open_permits"), F.sum("units").over(so_far).alias("open_units"))


def demolition_growth_correlation(tables: Tables) -> DataFrame:
    """Per zoning classification, how demolished and new units correlate over its neighborhoods.

    Units are first totalled per classification and neighborhood, so each neighborhood
    counts once.  The correlation is NULL with fewer than two neighborhoods that have
    both totals, or where either total is the same in all of them.
    """
    totals = _grouped(_star(tables, "zoning_dim", "location_dim"), ["zoning_classification", "neighborhood"],
                      [F.sum("demolished_units_permitted").alias("gone"), F.sum("new_units_permitted").alias("new")])
    found = totals.groupBy("_g_zoning_classification").agg(
        F.min("zoning_classification").alias("zoning_classification"),
        F.count_if(F.col("gone").isNotNull() & F.col("new").isNotNull()).alias("neighborhoods"),
        pearson(F.col("gone"), F.col("new")).alias("correlation"))
    return found.select("zoning_classification", "neighborhoods", "correlation")


# -- jobs ------------------------------------------------------------------

def _tables(spark: SparkSession, folder: str) -> Tables:
    """The published warehouse for ``folder``; built first when absent or stale.

    When the load fails because a key is broken there is nothing to report on, and
    all tables are empty.
    """
    try:
        return warehouse_tables(spark, folder)
    except KeyViolation:
        frames = warehouse_frames(read_table(spark, folder, RAW_TABLE))
        return {name: frame.where(F.lit(False)) for name, frame in frames.items()}


def run_top_neighborhoods_by_dwelling(spark: SparkSession, folder: str) -> DataFrame:
    """Top three neighborhoods by new units within each dwelling type."""
    return top_neighborhoods_by_dwelling(_tables(spark, folder))


def run_top_neighborhoods_by_zoning(spark: SparkSession, folder: str) -> DataFrame:
    """Top three neighborhoods by new units within each zoning class."""
    return top_neighborhoods_by_zoning(_tables(spark, folder))


def run_commercial_development(spark: SparkSession, folder: str) -> DataFrame:
    """New units and permits per neighborhood in commercial zoning, 2023-2025."""
    return commercial_development(_tables(spark, folder))


def run_units_by_zoning_and_dwelling(spark: SparkSession, folder: str) -> DataFrame:
    """New units per zoning classification and dwelling type."""
    return units_by_zoning_and_dwelling(_tables(spark, folder))


def run_demolitions_by_zoning(spark: SparkSession, folder: str) -> DataFrame:
    """Demolished beside new units per zoning classification with demolitions."""
    return demolitions_by_zoning(_tables(spark, folder))


def run_units_by_neighborhood_and_year(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly new and demolished units per neighborhood from the warehouse."""
    return units_by_neighborhood_and_year(_tables(spark, folder))


def run_monthly_permit_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Permits issued per month of 2022 from freshly cleaned staging."""
    return monthly_permit_counts(clean_permits(read_table(spark, folder, RAW_TABLE)))


def run_permit_processing_times(spark: SparkSession, folder: str) -> DataFrame:
    """Median processing times from freshly cleaned staging."""
    return permit_processing_times(clean_permits(read_table(spark, folder, RAW_TABLE)))


def run_demolition_growth_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Correlation of demolished and new units per zoning classification, from the warehouse."""
    return demolition_growth_correlation(_tables(spark, folder))


def run_units_under_construction(spark: SparkSession, folder: str) -> DataFrame:
    """Units started, completed and open per neighborhood and month, from freshly cleaned staging."""
    return units_under_construction(clean_permits(read_table(spark, folder, RAW_TABLE)))
