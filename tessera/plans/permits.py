"""Permit staging: from the raw permit export to the cleaned staging table.

The raw export has 60 title-case columns.  Staging keeps 40 of them under
normalized names, typed, with dates parsed, a unit-consistency flag, only
permits issued from 2012 on, and one row per permit number: the permit's last
record in file order (greatest ``OBJECTID``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.dates import PERMIT_DATE_FORMATS, parse_timestamp
from tessera.operators.cleaning import (
    cast_identifier, cast_nullable_int, dedupe_keep_last, drop_columns, filter_years,
    flag_mismatch, normalize_columns, rename_columns, select_columns,
)
from tessera.operators.relational import insert_ignore
from tessera.sources.tables import read_table
from tessera.sources.warehouse import Warehouse

RAW_TABLE = "building_permits"
UPDATES_TABLE = "permit_updates"
ORDER_COLUMN = "objectid"
RAW_ORDER_COLUMN = "OBJECTID"
ISSUED_FROM_YEAR = 2012

# Normalized export headers and the staged names they are renamed to.  The
# condo flag appears both as the spaced export header run through the header
# rule and as the underscore-joined header.
PERMIT_RENAMES = {
    "development_site_square_feet": "development_site_sqft",
    "type_of_dwelling_unit": "dwelling_unit_type",
    "type_of_dwelling_unit_per_code": "dwelling_unit_type_code",
    "condo_parcel_or_plat_ y_n ": "condo_parcel_or_plat",
    "condo_parcel_or_plat_y_n": "condo_parcel_or_plat",
    "zoning_report_zone": "zoning_reported_zone",
    "zoning_class": "zoning_classification",
    "issued_date": "permit_issued_date",
    "final_date": "permit_final_date",
    "expiration_date": "permit_expiration_date",
}

# System-generated fields dropped first.
SYSTEM_COLUMNS = [
    "objectid", "sort", "status_color", "villnumb", "maf_id", "devsite_id",
    "recordnumber", "parent_construction_permit", "xcoord_stateplane",
    "ycoord_stateplane", "x", "y",
]
# Columns that repeat information held elsewhere.
REDUNDANT_COLUMNS = [
    "quarter_and_year_issued", "quarter_and_year_final", "description_of_work",
    "year_issued", "year_finaled",
]
# Columns dropped for having more than 1,000 missing values.
SPARSE_COLUMNS = [
    "master_user_permit_number", "most_recent_inspection_date",
    "most_recent_inspection_type", "permit_expiration_date",
]
WHOLE_NUMBER_COLUMNS = ["quarter_final", "council_district"]
CENSUS_COLUMNS = [
    "geoid10", "geoid20", "census_block_2010", "census_block_group_2010",
    "census_block_2020", "census_block_group_2020",
]
DATE_COLUMNS = ["application_date", "permit_issued_date", "permit_final_date"]
RAW_DATE_COLUMNS = ["Application_Date", "Issued_Date", "Final_Date"]

# The 40 staged columns, in order.
STAGING_COLUMNS = [
    "permit_number", "permit_stage", "type_of_permit",
    "project_address", "neighborhood", "community_reporting_area",
    "community_reporting_area_number", "council_district", "urban_village_name",
    "urban_village_type", "comp_plan_name", "comp_plan_type", "longitude", "latitude",
    "zoning_primary_zone", "zoning_category", "zoning_classification",
    "zoning_all_zones", "zoning_reported_zone",
    "new_units_permitted", "demolished_units_permitted", "net_units_permitted",
    "sleeping_rooms_permitted", "dwelling_unit_type", "dwelling_unit_type_code",
    "condo_parcel_or_plat", "unit_mismatch",
    "application_date", "permit_issued_date", "permit_final_date",
    "quarter_issued", "quarter_final",
    "census_block_2010", "census_block_group_2010", "geoid10",
    "census_block_2020", "census_block_group_2020", "geoid20",
    "source", "development_site_sqft",
]


def typed_permits(raw: DataFrame, keep_order: bool = True) -> DataFrame:
    """Normalize headers, rename, drop system and redundant fields, type values.

    The result is the frame the profile of missing values describes: whole
    number and identifier casts, the three dates parsed, ``unit_mismatch``
    added; no row is removed.  With ``keep_order`` the record id survives as
    ``objectid`` so the latest record of a permit can still be found.
    """
    df = rename_columns(normalize_columns(raw), PERMIT_RENAMES)
    drop = [c for c in SYSTEM_COLUMNS if not (keep_order and c == ORDER_COLUMN)]
    df = drop_columns(df, drop)
    df = drop_columns(df, ["quarter_and_year_issued", "quarter_and_year_final",
                           "description_of_work"])
    df = cast_identifier(cast_nullable_int(df, WHOLE_NUMBER_COLUMNS), CENSUS_COLUMNS)
    df = df.withColumns({c: parse_timestamp(F.col(c), PERMIT_DATE_FORMATS) for c in DATE_COLUMNS})
    df = drop_columns(df, ["year_issued", "year_finaled"])
    return flag_mismatch(df, "net_units_permitted", "new_units_permitted",
                         "demolished_units_permitted", "unit_mismatch")


def issued_permits(raw: DataFrame) -> DataFrame:
    """Typed permits issued in 2012 or later, before one row per permit is kept."""
    df = drop_columns(typed_permits(raw), SPARSE_COLUMNS)
    return filter_years(df, "permit_issued_date", start=ISSUED_FROM_YEAR)


def clean_permits(raw: DataFrame, order_by: tuple[str, ...] = (ORDER_COLUMN,)) -> DataFrame:
    """The 40-column staging frame: one row per permit number, issued 2012 on.

    The year filter runs before the keep-last step, so a permit whose latest
    record fails the filter keeps its latest record that passes.  ``order_by``
    names the (normalized) columns that give file order.
    """
    latest = dedupe_keep_last(issued_permits(raw), ["permit_number"], list(order_by))
    return select_columns(latest, STAGING_COLUMNS)


EXPORT_POSITION = "export_position"


def without_copies(base: DataFrame, later: DataFrame) -> DataFrame:
    """Records of ``later`` that do not equal a record of ``base`` in every column.

    A copy left in would count as newer than a revision between the two; a record that
    differs in any column is a revision and stays.
    """
    # A NULL does not change a hash, so where the NULLs are is hashed as well.
    content = F.xxhash64(*[F.col(f"`{c}`") for c in base.columns], *[F.col(f"`{c}`").isNull() for c in base.columns])
    seen = base.select(RAW_ORDER_COLUMN, content.alias("_content"))
    return later.withColumn("_content", content).join(
        seen, [RAW_ORDER_COLUMN, "_content"], "left_anti").drop("_content").select(*later.columns)


def permit_sequence(base: DataFrame, later: DataFrame) -> DataFrame:
    """The base export followed by a later one without copies, as one ordered sequence.

    File order inside each export is record-id order, and every record of the
    later export comes after every record of the base: the order key is
    (``export_position``, ``OBJECTID``).
    """
    return (base.withColumn(EXPORT_POSITION, F.lit(0))
            .unionByName(without_copies(base, later).withColumn(EXPORT_POSITION, F.lit(1))))


def merge_permit_exports(base: DataFrame, later: DataFrame) -> DataFrame:
    """Staging rebuilt from the base export followed by the later export."""
    return clean_permits(permit_sequence(base, later), (EXPORT_POSITION, ORDER_COLUMN))


def incremental_permit_load(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Staged rows of ``incoming`` whose permit number is not yet staged.

    Insert-ignore semantics: existing rows always win, even against newer
    revisions; a NULL permit number is one key.  Appending the result to the
    existing staging is idempotent: a second load finds every key present.
    """
    return insert_ignore(existing, incoming, ["permit_number"])


def permit_export_changes(base: DataFrame, later: DataFrame) -> DataFrame:
    """Permits a later export adds to staging or revises, with the columns that differ.

    Only permits named in the later export can change, so both stagings are built for
    those alone.  NULL equals NULL and NaN equals NaN; text compares exactly.
    """
    named = later.select(F.col("Permit_Number").alias("_named")).distinct()
    touched = base.join(named, F.col("Permit_Number").eqNullSafe(F.col("_named")), "left_semi")
    before = clean_permits(touched).select(F.lit(True).alias("_staged"), *[F.col(c).alias(f"_{c}") for c in STAGING_COLUMNS])
    both = merge_permit_exports(touched, later).join(before, F.col("permit_number").eqNullSafe(F.col("_permit_number")), "left")
    differs = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_{c}")), F.lit(c)) for c in STAGING_COLUMNS]))
    added = F.col("_staged").isNull()
    changed = both.select("permit_number", F.when(added, "added").otherwise("revised").alias("change"),
                          F.when(~added, differs).alias("changed_columns"))
    return changed.where((F.col("change") == "added") | (F.size("changed_columns") > 0))


def latest_permit_records(raw: DataFrame) -> DataFrame:
    """Each permit's last raw record over all years, 60 raw columns unchanged."""
    return dedupe_keep_last(raw, ["Permit_Number"], RAW_ORDER_COLUMN)


def unparsed_permit_dates(raw: DataFrame) -> DataFrame:
    """Distinct raw date texts that do not parse, per date column, with counts."""
    stacked = raw.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value"))
        for c in RAW_DATE_COLUMNS])))
    bad = stacked.where(F.col("raw_value").isNotNull()
                        & parse_timestamp(F.col("raw_value")).isNull())
    return bad.groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).alias("rows"))


def unit_mismatch_report(staging: DataFrame) -> DataFrame:
    """Staged permits whose unit counts disagree or are incomplete."""
    return staging.where(F.col("unit_mismatch")).select(
        "permit_number", "new_units_permitted", "demolished_units_permitted",
        "net_units_permitted")


def permit_number_uniqueness(raw: DataFrame) -> DataFrame:
    """Rows, distinct permit numbers (NULL is one) and whether they agree."""
    issued = issued_permits(raw)
    row = issued.agg(
        F.count(F.lit(1)).alias("n_rows"),
        (F.count_distinct("permit_number")
         + F.max(F.col("permit_number").isNull().cast("int")).cast("bigint")).alias("n_keys"))
    row = row.select("n_rows", F.coalesce("n_keys", F.lit(0)).cast("bigint").alias("n_keys"))
    return row.withColumn("is_unique", F.col("n_rows") == F.col("n_keys"))


def permit_warehouse(spark: SparkSession, warehouse_dir: str | None, namespace: str) -> Warehouse:
    """The namespace a permit job publishes to."""
    return Warehouse(spark, namespace, warehouse_dir)


# -- jobs ------------------------------------------------------------------

def run_clean_permits(spark: SparkSession, folder: str, warehouse_dir: str | None = None,
                      namespace: str = "permits") -> DataFrame:
    """Publish ``<namespace>.permit_staging`` from the raw export and return it."""
    wh = permit_warehouse(spark, warehouse_dir, namespace)
    return wh.publish(clean_permits(read_table(spark, folder, RAW_TABLE)), "permit_staging")


def run_merge_permit_exports(spark: SparkSession, folder: str, warehouse_dir: str | None = None,
                             namespace: str = "permits_merged") -> DataFrame:
    """Replace ``<namespace>.permit_staging`` with the merge of both exports."""
    wh = permit_warehouse(spark, warehouse_dir, namespace)
    merged = merge_permit_exports(read_table(spark, folder, RAW_TABLE),
                                  read_table(spark, folder, UPDATES_TABLE))
    return wh.publish(merged, "permit_staging")


def run_incremental_permit_load(spark: SparkSession, folder: str,
                                warehouse_dir: str | None = None,
                                namespace: str = "permits_incremental") -> DataFrame:
    """Stage the base export, then append only the later export's new permits."""
    wh = permit_warehouse(spark, warehouse_dir, namespace)
    staged = wh.publish(clean_permits(read_table(spark, folder, RAW_TABLE)), "permit_staging")
    incoming = clean_permits(read_table(spark, folder, UPDATES_TABLE))
    return wh.append(incremental_permit_load(staged, incoming), "permit_staging")


def run_permit_export_changes(spark: SparkSession, folder: str) -> DataFrame:
    """What the later export changes in the staging of the first one."""
    return permit_export_changes(read_table(spark, folder, RAW_TABLE), read_table(spark, folder, UPDATES_TABLE))


def run_latest_permit_records(spark: SparkSession, folder: str) -> DataFrame:
    """Each permit's last raw record over all years, raw columns unchanged."""
    return latest_permit_records(read_table(spark, folder, RAW_TABLE))


def run_unparsed_permit_dates(spark: SparkSession, folder: str, warehouse_dir: str | None = None,
                              namespace: str = "permits") -> DataFrame:
    """Write the quarantine table of unparsable date texts and return it."""
    wh = permit_warehouse(spark, warehouse_dir, namespace)
    report = unparsed_permit_dates(read_table(spark, folder, RAW_TABLE))
    return wh.publish(report, "unparsed_permit_dates")


def run_unit_mismatch_report(spark: SparkSession, folder: str) -> DataFrame:
    """Staged permits whose unit counts disagree or are incomplete."""
    return unit_mismatch_report(clean_permits(read_table(spark, folder, RAW_TABLE)))


def run_permit_number_uniqueness(spark: SparkSession, folder: str) -> DataFrame:
    """Whether permit numbers are unique after the issue-year filter."""
    return permit_number_uniqueness(read_table(spark, folder, RAW_TABLE))
