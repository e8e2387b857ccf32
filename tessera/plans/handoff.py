"""Spreadsheet hand-off of permits and prices: export and ingest jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.dates import parse_timestamp
from tessera.plans.permits import RAW_DATE_COLUMNS, RAW_TABLE, clean_permits
from tessera.plans.prices import PRICES_TABLE, prices_long
from tessera.session import warehouse_root
from tessera.sources.tables import read_table
from tessera.sources.workbooks import export_workbooks, read_workbooks, workbook_headers
from tessera.sources.warehouse import Warehouse


def export_permit_workbooks(staging: DataFrame, folder: str) -> DataFrame:
    """One workbook per issue year (more when a year exceeds a sheet); manifest."""
    year = F.year("permit_issued_date")
    manifest = export_workbooks(staging, folder, year, ["permit_number"], prefix="issue_year")
    return manifest.select(F.col("partition").cast("int").alias("issue_year"),
                           "workbook", "rows")


def export_long_prices_workbook(long: DataFrame, folder: str) -> DataFrame:
    """The long price table as workbooks of at most one sheet each; manifest."""
    manifest = export_workbooks(long, folder, None, ["Region", "Date"], prefix="prices_long")
    return manifest.select("workbook", "rows", "path")


def ingest_permit_workbooks(spark: SparkSession, path: str,
                            schema: T.StructType) -> DataFrame:
    """Raw permit workbooks into one table; the three date columns parsed.

    ``schema`` gives the export's headers and types.  Date cells may hold text
    in any accepted layout or real spreadsheet dates; both become
    ``timestamp_ntz``, and unparsable text becomes NULL.
    """
    as_text = T.StructType([T.StructField(f.name, T.StringType())
                            if f.name in RAW_DATE_COLUMNS else f for f in schema.fields])
    rows = read_workbooks(spark, path, as_text)
    return rows.withColumns({c: parse_timestamp(F.col(c)) for c in RAW_DATE_COLUMNS})


def ingest_price_workbooks(spark: SparkSession, path: str,
                           schema: T.StructType | None = None) -> DataFrame:
    """Median-price workbooks into one wide table with file and row of origin.

    Without a schema, ``Region`` is text and every other header found in any
    workbook is a price column, NULL for the workbooks that lack it.
    """
    if schema is None:
        header = workbook_headers(spark, path)
        schema = T.StructType([T.StructField(h, T.StringType() if h == "Region"
                                             else T.DoubleType()) for h in header])
    return read_workbooks(spark, path, schema)


def export_folder(spark: SparkSession, name: str, run_id: str) -> str:
    """A new folder for one export run below the warehouse."""
    return f"{warehouse_root(spark)}/exports/{name}/{run_id}"


# -- jobs ------------------------------------------------------------------

def run_export_permit_workbooks(spark: SparkSession, folder: str,
                                out: str | None = None) -> DataFrame:
    """Export staging as yearly workbooks below ``out`` (default: the warehouse)."""
    staging = clean_permits(read_table(spark, folder, RAW_TABLE))
    out = out or export_folder(spark, "permit_workbooks", Warehouse(spark, "exports").run_id)
    return export_permit_workbooks(staging, out)


def run_export_long_prices_workbook(spark: SparkSession, folder: str,
                                    out: str | None = None) -> DataFrame:
    """Write the long price table as workbooks; return the manifest."""
    long = prices_long(read_table(spark, folder, PRICES_TABLE))
    out = out or export_folder(spark, "prices_long", Warehouse(spark, "exports").run_id)
    return export_long_prices_workbook(long, out)
