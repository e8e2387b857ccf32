"""The permit warehouse: four dimensions, permit dates and the fact table.

Everything derives from the staging table.  Dimensions are the distinct
attribute tuples of the staged permits, compared the way a case- and
accent-insensitive database collation compares text, with dense surrogate ids.
The fact table holds one row per loadable permit with the id of the dimension
row carrying that permit's own attribute values, so it never fans out.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.text import fold
from tessera.operators.conform import conform_types
from tessera.operators.relational import (
    assign_dense_ids, distinct_rows, foreign_key_violations, insert_ignore, key_violations, lookup_ids,
)
from tessera.plans.permits import RAW_TABLE, UPDATES_TABLE, clean_permits, merge_permit_exports
from tessera.sources.tables import read_table, source_version, table_path
from tessera.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Dimension:
    """A dimension: its table, id column, attributes and the literal join keys."""

    table: str
    id_col: str
    attributes: tuple[str, ...]
    join_keys: tuple[str, ...]
    fact_id: str


LOCATION = Dimension(
    "location_dim", "location_id",
    ("project_address", "neighborhood", "community_reporting_area",
     "community_reporting_area_number", "council_district", "urban_village_name",
     "urban_village_type", "longitude", "latitude"),
    ("project_address",), "location_id")
ZONING = Dimension(
    "zoning_dim", "zoning_id",
    ("zoning_primary_zone", "zoning_category", "zoning_classification",
     "zoning_all_zones", "zoning_reported_zone"),
    ("zoning_primary_zone", "zoning_reported_zone"), "zoning_id")
PERMIT_TYPE = Dimension(
    "permit_type_dim", "permit_type_id",
    ("permit_stage", "type_of_permit", "source"),
    ("permit_stage", "type_of_permit"), "permit_type_id")
DWELLING_UNIT = Dimension(
    "dwelling_unit_dim", "dwelling_unit_id",
    ("dwelling_unit_type", "dwelling_unit_type_code", "condo_parcel_or_plat"),
    ("dwelling_unit_type", "dwelling_unit_type_code"), "dwelling_unit_id")
DIMENSIONS = (LOCATION, ZONING, PERMIT_TYPE, DWELLING_UNIT)

# Staged columns a fact row needs: the permit number and the literal join keys.
FACT_REQUIRED = ("permit_number", "project_address", "zoning_primary_zone",
                 "zoning_reported_zone", "dwelling_unit_type", "dwelling_unit_type_code",
                 "permit_stage", "type_of_permit")
FACT_JOIN_COLUMNS = FACT_REQUIRED[1:]
MEASURES = ("new_units_permitted", "demolished_units_permitted", "net_units_permitted")

# Declared text lengths of the warehouse columns, in characters.
TEXT_LENGTHS = {
    "project_address": 255,
    "neighborhood": 100, "community_reporting_area": 100, "urban_village_name": 100,
    "urban_village_type": 100, "type_of_permit": 100, "dwelling_unit_type": 100,
    "zoning_all_zones": 100,
    "permit_stage": 50, "source": 50, "zoning_primary_zone": 50, "zoning_category": 50,
    "zoning_classification": 50, "zoning_reported_zone": 50, "dwelling_unit_type_code": 50,
    "condo_parcel_or_plat": 1,
}
NUMBER_TYPES = {
    "community_reporting_area_number": "decimal(5,2)", "council_district": "int",
    "longitude": "decimal(10,7)", "latitude": "decimal(10,7)",
    "issued_quarter": "int", "final_quarter": "int",
    "new_units_permitted": "int", "demolished_units_permitted": "int", "net_units_permitted": "int",
}
DATE_TYPES = {"application_date": "date", "issued_date": "date", "final_date": "date"}
COLUMN_TYPES = {**{c: f"varchar({n})" for c, n in TEXT_LENGTHS.items()}, **NUMBER_TYPES, **DATE_TYPES}
# Warehouse columns that have another name in staging.
STAGED_NAMES = {"issued_date": "permit_issued_date", "final_date": "permit_final_date",
                "issued_quarter": "quarter_issued", "final_quarter": "quarter_final"}
# All staged columns the warehouse holds, in the order of its tables.
CONFORMED_COLUMNS = ("permit_number", *LOCATION.attributes, *ZONING.attributes, *PERMIT_TYPE.attributes,
                     *DWELLING_UNIT.attributes, *DATE_TYPES, "issued_quarter", "final_quarter", *MEASURES)


class KeyViolation(RuntimeError):
    """A primary, unique or foreign key of the warehouse is broken."""


def dimension_keys(staging: DataFrame, dim: Dimension) -> DataFrame:
    """Distinct attribute tuples with dense ids, values as staged (not narrowed)."""
    distinct = distinct_rows(staging, dim.attributes)
    return assign_dense_ids(distinct, dim.id_col, dim.attributes, dim.attributes)


def narrow_dimension(keys: DataFrame, dim: Dimension) -> DataFrame:
    """Fit the numbers of a dimension, and the condo flag, to their declared column types."""
    declared = {c: t for c, t in COLUMN_TYPES.items() if c in dim.attributes and (c in NUMBER_TYPES or c == "condo_parcel_or_plat")}
    return conform_types(keys, declared, lenient=True)


def zoning_unique_violations(zoning: DataFrame) -> DataFrame:
    """Complete (primary, reported) pairs held by more than one zoning tuple."""
    return key_violations(zoning, ["zoning_primary_zone", "zoning_reported_zone"],
                          primary=False)


def with_warehouse_names(staging: DataFrame) -> DataFrame:
    """Staged permits under the warehouse's column names."""
    return staging.withColumnsRenamed({old: new for new, old in STAGED_NAMES.items()})


def conform_permit_types(staging: DataFrame) -> DataFrame:
    """Every staged permit fitted to the warehouse's column types, so that no value fails the load."""
    return conform_types(with_warehouse_names(staging).select(*CONFORMED_COLUMNS), COLUMN_TYPES, lenient=True)


def permit_dates(staging: DataFrame) -> DataFrame:
    """One row per staged permit with a permit number: dates and quarters."""
    columns = [*DATE_TYPES, "issued_quarter", "final_quarter"]
    dated = with_warehouse_names(staging.where(F.col("permit_number").isNotNull())).select("permit_number", *columns)
    return conform_types(dated, {c: COLUMN_TYPES[c] for c in columns}, lenient=True)


def loadable_permits(staging: DataFrame) -> DataFrame:
    """Staged permits whose fact join columns are all present."""
    cond = None
    for c in FACT_REQUIRED:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return staging.where(cond)


def fact_permits(staging: DataFrame, keys: dict[str, DataFrame], match: str = "row") -> DataFrame:
    """Fact rows: each loadable permit with its four dimension ids and measures.

    ``keys`` maps each dimension table to its keyed, un-narrowed tuples.  With
    ``match="row"`` a permit is matched on all of a dimension's attributes,
    NULL-safe, so it finds exactly its own row.  With ``match="key"`` it is
    matched on the dimension's literal join keys only (NULL matching nothing),
    and a key shared by several dimension rows resolves to the lowest id.  The
    three small dimensions go first so their joins can be broadcast when their
    measured size allows; the location join, whose dimension grows with the
    data, shuffles once.
    """
    if match not in ("row", "key"):
        raise ValueError("match must be 'row' or 'key'")
    rows = loadable_permits(staging).select(
        "permit_number", *MEASURES,
        *sorted({a for d in DIMENSIONS for a in d.attributes}))
    for dim in (ZONING, DWELLING_UNIT, PERMIT_TYPE, LOCATION):
        if match == "row":
            rows = lookup_ids(rows, keys[dim.table], dim.attributes, dim.id_col)
        else:
            lowest = _lowest_id_per_key(keys[dim.table], dim)
            rows = lookup_ids(rows, lowest, dim.join_keys, dim.id_col, null_safe=False)
    return conform_types(rows.select(
        "permit_number", "location_id", "zoning_id", "dwelling_unit_id", "permit_type_id", *MEASURES),
        {m: COLUMN_TYPES[m] for m in MEASURES}, lenient=True)


def _lowest_id_per_key(keyed: DataFrame, dim: Dimension) -> DataFrame:
    """One row per literal join key (folded text): the lowest id and a label."""
    complete = keyed
    for k in dim.join_keys:
        complete = complete.where(F.col(k).isNotNull())
    grouped = complete.groupBy(*[fold(F.col(k)).alias("_g_" + k) for k in dim.join_keys]).agg(
        F.min(dim.id_col).alias(dim.id_col), *[F.min(k).alias(k) for k in dim.join_keys])
    return grouped.select(dim.id_col, *dim.join_keys)


def fact_foreign_key_violations(fact: DataFrame, dims: dict[str, DataFrame],
                                dates: DataFrame) -> DataFrame:
    """Fact rows whose non-NULL references have no parent row."""
    parts = []
    for dim in DIMENSIONS:
        orphans = foreign_key_violations(fact, dims[dim.table], dim.fact_id, dim.id_col,
                                         ["permit_number"])
        parts.append(orphans.withColumn("violated_column", F.lit(dim.fact_id)))
    orphans = foreign_key_violations(fact, dates, "permit_number", "permit_number",
                                     ["permit_number"])
    parts.append(orphans.withColumn("violated_column", F.lit("permit_number")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def permit_key_violations(staging: DataFrame) -> DataFrame:
    """Staged values that would break the warehouse's primary and unique keys."""
    pk = key_violations(staging, ["permit_number"], primary=True).select(
        F.lit("permit_dates").alias("table_name"),
        F.coalesce(F.col("permit_number").cast("string"), F.lit("NULL")).alias("key_value"),
        "rows")
    zoning = distinct_rows(staging, ZONING.attributes)
    pairs = zoning_unique_violations(zoning)
    # Count the staged rows holding each violating pair.
    pair_keys = ["zoning_primary_zone", "zoning_reported_zone"]
    staged_pairs = staging.where(F.col(pair_keys[0]).isNotNull()
                                 & F.col(pair_keys[1]).isNotNull())
    involved = lookup_ids(
        staged_pairs.select(*pair_keys),
        pairs.withColumn("_pair", F.concat_ws("|", *pair_keys)), pair_keys, "_pair")
    uk = involved.groupBy("_pair").agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("zoning_dim").alias("table_name"), F.col("_pair").alias("key_value"), "rows")
    return pk.unionByName(uk)


def permits_missing_from_fact(staging: DataFrame) -> DataFrame:
    """Staged permits kept in permit dates but absent from the fact table."""
    with_number = staging.where(F.col("permit_number").isNotNull())
    nulls = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c))
                                      for c in FACT_JOIN_COLUMNS]))
    return (with_number.select("permit_number", nulls.alias("null_columns"))
            .where(F.size("null_columns") > 0))


def fact_join_fanout(staging: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Rows each permit would produce under the literal dimension joins.

    The product of the matching row counts of the four dimensions, each matched
    on its literal join keys (text up to case and accents, NULL matching
    nothing).  Only permits with at least one candidate are listed.
    """
    rows = staging.where(F.col("permit_number").isNotNull()).select(
        "permit_number", *FACT_JOIN_COLUMNS)
    product = F.lit(1).cast("bigint")
    for dim in DIMENSIONS:
        dim_df = dims[dim.table]
        keys = list(dim.join_keys)
        complete = dim_df
        for k in keys:
            complete = complete.where(F.col(k).isNotNull())
        counts = (complete.groupBy(*[fold(F.col(k)).alias("_g_" + k) for k in keys])
                  .agg(*[F.min(k).alias(k) for k in keys], F.count(F.lit(1)).alias("_cnt")))
        rows = lookup_ids(rows, counts, keys, "_cnt", null_safe=False).withColumnRenamed(
            "_cnt", "_n_" + dim.table)
        product = product * F.col("_n_" + dim.table)
    return rows.select("permit_number", product.alias("candidates"))


def type_conformance_violations(staging: DataFrame) -> DataFrame:
    """Per declared text column: staged values longer than the column allows."""
    aggs = [F.count_if(F.char_length(F.col(c)) > F.lit(n)).alias(c)
            for c, n in TEXT_LENGTHS.items()]
    counts = staging.agg(*aggs)
    stacked = F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(n).alias("max_length"),
                 F.col(c).alias("too_long")) for c, n in TEXT_LENGTHS.items()]))
    return counts.select(stacked)


# -- building and publishing ------------------------------------------------

TABLE_ORDER = ("permit_staging", "location_dim", "zoning_dim", "permit_type_dim",
               "dwelling_unit_dim", "permit_dates", "fact_permits")


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def warehouse_key_problems(dims: dict[str, DataFrame], dates: DataFrame,
                           fact: DataFrame) -> DataFrame:
    """Every broken primary, unique or foreign key, as (table, problem) rows.

    All checks form one query, so they run as one job whose stages Spark
    schedules side by side.
    """
    checks = [zoning_unique_violations(dims["zoning_dim"]).select(
        F.lit("zoning_dim").alias("table_name"),
        F.lit("repeated (zoning_primary_zone, zoning_reported_zone)").alias("problem"))]
    primary = {"permit_dates": (dates, "permit_number"), "fact_permits": (fact, "permit_number")}
    primary.update({d.table: (dims[d.table], d.id_col) for d in DIMENSIONS})
    for name, (df, key) in primary.items():
        checks.append(key_violations(df, [key], primary=True).select(
            F.lit(name).alias("table_name"),
            F.lit(f"primary key {key} repeated or NULL").alias("problem")))
    checks.append(fact_foreign_key_violations(fact, dims, dates).select(
        F.lit("fact_permits").alias("table_name"),
        F.concat(F.lit("no parent row for "), F.col("violated_column")).alias("problem")))
    return _union_all(checks)


def load_warehouse(wh: Warehouse, staged: DataFrame, keys_of: Callable[[DataFrame, Dimension], DataFrame],
                   after: int | None = None) -> dict[str, DataFrame]:
    """Write, check and publish the seven tables and the dimensions' key tables.

    Every table is first written to its own version folder, the independent ones as
    concurrent Spark jobs.  The primary, unique and foreign keys are checked on those
    written tables, and only when all hold does one commit publish them together.  A
    failed check publishes nothing and raises :class:`KeyViolation`; a stopped run
    leaves the previous warehouse in place.
    """
    spark = wh.spark
    written: dict[str, str] = {}

    def stage_all(frames: dict[str, DataFrame]) -> dict[str, DataFrame]:
        with ThreadPoolExecutor(max_workers=len(frames)) as pool:
            paths = dict(zip(frames, pool.map(lambda n: wh.write_version(frames[n], n),
                                              list(frames))))
        written.update(paths)
        return {n: spark.read.parquet(p) for n, p in paths.items()}

    staging = stage_all({"permit_staging": staged})["permit_staging"]
    keyed = stage_all({key_table(d): keys_of(staging, d) for d in DIMENSIONS})
    keys = {d.table: keyed[key_table(d)] for d in DIMENSIONS}
    tables = stage_all({**{d.table: narrow_dimension(keys[d.table], d) for d in DIMENSIONS},
                        "permit_dates": permit_dates(staging),
                        "fact_permits": fact_permits(staging, keys)})
    dims = {d.table: tables[d.table] for d in DIMENSIONS}

    problems = warehouse_key_problems(dims, tables["permit_dates"],
                                      tables["fact_permits"]).distinct().collect()
    if problems:
        raise KeyViolation("; ".join(f"{r['table_name']}: {r['problem']}" for r in problems))

    wh.commit(written, after)
    # For SQL users; the catalog moves one table at a time.
    for name in TABLE_ORDER:
        wh.point(name, written[name])
    return {"permit_staging": staging, **keyed, **tables}


def key_table(dim: Dimension) -> str:
    """The table of a dimension's ids and attributes as staged, before they are narrowed."""
    return dim.table + "_keys"


def build_permit_warehouse(wh: Warehouse, raw: DataFrame) -> DataFrame:
    """Build and publish the seven warehouse tables from a raw export; report row counts.

    A rerun replaces them by the same tables.
    """
    tables = load_warehouse(wh, clean_permits(raw), dimension_keys)
    counts = _union_all([tables[name].agg(F.count(F.lit(1)).alias("row_count"))
                         .select(F.lit(name).alias("table_name"), "row_count") for name in TABLE_ORDER])
    rows = {r["table_name"]: r["row_count"] for r in counts.collect()}
    return wh.spark.createDataFrame([(n, rows[n]) for n in TABLE_ORDER],
                                    "table_name string, row_count bigint")


def extended_keys(staging: DataFrame, known: DataFrame, dim: Dimension) -> DataFrame:
    """``known`` tuples with their ids, then the staged ones it lacks, numbered on from the largest id."""
    fresh = insert_ignore(known, distinct_rows(staging, dim.attributes), dim.attributes)
    top = known.agg(F.coalesce(F.max(dim.id_col), F.lit(0))).first()[0]
    numbered = assign_dense_ids(fresh, dim.id_col, dim.attributes, dim.attributes)
    return known.unionByName(numbered.withColumn(dim.id_col, (F.col(dim.id_col) + top).cast("int")))


def refresh_permit_warehouse(wh: Warehouse, staged: DataFrame) -> DataFrame:
    """Bring a published warehouse to a newer staging; report rows before, added and after.

    Staging, dates and facts are renewed.  Dimensions keep every row and id, whether
    permits still use them or not, and grow by the tuples they lack, so ids that were
    handed out stay valid.  Applying the same staging again changes nothing.  A row
    counts as added if its permit number or id was not there before.
    """
    number, _ = wh.committed()
    before = wh.snapshot()
    after = load_warehouse(wh, staged, lambda staging, dim: extended_keys(staging, before[key_table(dim)], dim), number)
    ids = {d.table: d.id_col for d in DIMENSIONS}
    count = lambda df, part, name: df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("table_name"), F.lit(part).alias("part"), "n")
    parts = []
    for name in TABLE_ORDER:
        key = ids.get(name, "permit_number")
        old, new = before[name].select(key), after[name].select(key)
        parts += [count(old, "before", name), count(insert_ignore(old, new, [key]), "added", name), count(new, "after", name)]
    found = {(r["table_name"], r["part"]): r["n"] for r in _union_all(parts).collect()}
    return wh.spark.createDataFrame([(n, *[found[n, part] for part in ("before", "added", "after")]) for n in TABLE_ORDER], REFRESH_SCHEMA)


REFRESH_SCHEMA = "table_name string, rows_before bigint, rows_added bigint, rows_after bigint"


def empty_like(spark: SparkSession, schema: T.StructType | str) -> DataFrame:
    """An empty frame with the given schema (a load that failed)."""
    return spark.createDataFrame([], schema)


# -- jobs ------------------------------------------------------------------

def warehouse_of(spark: SparkSession, folder: str, warehouse_dir: str | None, namespace: str) -> Warehouse:
    """The namespace that holds the tables built from this state of ``folder`` and no others."""
    wh = Warehouse(spark, f"{namespace}_{source_version(spark, table_path(folder, RAW_TABLE))}", warehouse_dir)
    wh.ensure_namespace()
    return wh


def _staged(spark: SparkSession, folder: str, wh: Warehouse) -> DataFrame:
    return wh.publish(clean_permits(read_table(spark, folder, RAW_TABLE)), "permit_staging")


def run_build_permit_warehouse(spark: SparkSession, folder: str,
                               warehouse_dir: str | None = None,
                               namespace: str = "permit_warehouse") -> DataFrame:
    """Build the warehouse; on a key violation publish nothing and return no rows."""
    wh = warehouse_of(spark, folder, warehouse_dir, namespace)
    try:
        counts = build_permit_warehouse(wh, read_table(spark, folder, RAW_TABLE))
    except KeyViolation:
        return empty_like(spark, "table_name string, row_count bigint")
    return counts


def run_refresh_permit_warehouse(spark: SparkSession, folder: str, warehouse_dir: str | None = None,
                                 namespace: str = "permit_warehouse_refreshed") -> DataFrame:
    """Apply the later export of ``folder`` to the warehouse built from the first one.

    The refreshed warehouse has a namespace of its own, which starts as the built one
    without copying any table.  If a key is broken before or after, no rows are returned.
    """
    wh = warehouse_of(spark, folder, warehouse_dir, namespace)
    staged = merge_permit_exports(read_table(spark, folder, RAW_TABLE), read_table(spark, folder, UPDATES_TABLE))
    try:
        wh.commit(built_warehouse(spark, folder, warehouse_dir).committed()[1])
        return refresh_permit_warehouse(wh, staged)
    except KeyViolation:
        return empty_like(spark, REFRESH_SCHEMA)


def run_dimension(spark: SparkSession, folder: str, dim: Dimension,
                  warehouse_dir: str | None = None,
                  namespace: str = "permit_tables") -> DataFrame:
    """Publish one dimension built from freshly staged permits."""
    wh = Warehouse(spark, namespace, warehouse_dir)
    staging = _staged(spark, folder, wh)
    built = narrow_dimension(dimension_keys(staging, dim), dim)
    if dim is ZONING:
        path = wh.write_version(built, dim.table)
        written = spark.read.parquet(path)
        if zoning_unique_violations(written).limit(1).count():
            return empty_like(spark, written.schema)
        wh.point(dim.table, path)
        return wh.read(dim.table)
    return wh.publish(built, dim.table)


def run_location_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the location dimension built from freshly staged permits."""
    return run_dimension(spark, folder, LOCATION)


def run_zoning_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the zoning dimension; no rows when its unique key is broken."""
    return run_dimension(spark, folder, ZONING)


def run_permit_type_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the permit type dimension built from freshly staged permits."""
    return run_dimension(spark, folder, PERMIT_TYPE)


def run_dwelling_unit_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the dwelling unit dimension built from freshly staged permits."""
    return run_dimension(spark, folder, DWELLING_UNIT)


def run_permit_dates(spark: SparkSession, folder: str, warehouse_dir: str | None = None,
                     namespace: str = "permit_tables") -> DataFrame:
    """Publish the permit dates table built from freshly staged permits."""
    wh = Warehouse(spark, namespace, warehouse_dir)
    return wh.publish(permit_dates(_staged(spark, folder, wh)), "permit_dates")


def built_warehouse(spark: SparkSession, folder: str, warehouse_dir: str | None = None,
                    namespace: str = "permit_warehouse") -> Warehouse:
    """The warehouse of ``folder`` as it is now, built if needed.

    Every state of a raw export has a namespace of its own, so tables of different
    builds never mix, and a build that stops midway leaves earlier ones whole.
    """
    wh = warehouse_of(spark, folder, warehouse_dir, namespace)
    if not wh.committed()[0]:
        build_permit_warehouse(wh, read_table(spark, folder, RAW_TABLE))
    return wh


def warehouse_tables(spark: SparkSession, folder: str, warehouse_dir: str | None = None,
                     namespace: str = "permit_warehouse") -> dict[str, DataFrame]:
    """The seven tables of :func:`built_warehouse`, all of one load."""
    tables = built_warehouse(spark, folder, warehouse_dir, namespace).snapshot()
    return {name: tables[name] for name in TABLE_ORDER}


def warehouse_frames(raw: DataFrame) -> dict[str, DataFrame]:
    """The warehouse tables as lazy frames over the raw export, nothing written.

    Reports that only read the warehouse use these so that Catalyst plans the
    whole chain, from the raw scan to the report, as one query.
    """
    staging = clean_permits(raw)
    keys = {d.table: dimension_keys(staging, d) for d in DIMENSIONS}
    frames = {"permit_staging": staging}
    frames.update({d.table: narrow_dimension(keys[d.table], d) for d in DIMENSIONS})
    frames["permit_dates"] = permit_dates(staging)
    frames["fact_permits"] = fact_permits(staging, keys)
    return frames


FACT_SCHEMA = ("permit_number bigint, location_id int, zoning_id int, dwelling_unit_id int, "
               "permit_type_id int, new_units_permitted int, demolished_units_permitted int, "
               "net_units_permitted int")


def run_fact_permits(spark: SparkSession, folder: str) -> DataFrame:
    """Build the warehouse and return its fact table; no rows if the load fails."""
    try:
        return warehouse_tables(spark, folder)["fact_permits"]
    except KeyViolation:
        return empty_like(spark, FACT_SCHEMA)


def run_fact_foreign_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """References of the stored fact table that the stored dimensions do not hold.

    Where the load fails on a broken unique key nothing is stored, and the tables are
    checked as they would have been.
    """
    try:
        return stored_key_violations(warehouse_tables(spark, folder))
    except KeyViolation:
        return stored_key_violations(warehouse_frames(read_table(spark, folder, RAW_TABLE)))


def stored_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Foreign-key violations among written warehouse tables."""
    dims = {d.table: tables[d.table] for d in DIMENSIONS}
    return fact_foreign_key_violations(tables["fact_permits"], dims, tables["permit_dates"])


def run_permit_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Staged values that would break the warehouse's primary or unique keys."""
    return permit_key_violations(clean_permits(read_table(spark, folder, RAW_TABLE)))


def run_permits_missing_from_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Staged permits left out of the fact table, with their NULL join columns."""
    return permits_missing_from_fact(clean_permits(read_table(spark, folder, RAW_TABLE)))


def run_fact_join_fanout(spark: SparkSession, folder: str, warehouse_dir: str | None = None,
                         namespace: str = "permit_tables") -> DataFrame:
    """Rows the literal dimension joins would give each staged permit."""
    wh = Warehouse(spark, namespace, warehouse_dir)
    staging = _staged(spark, folder, wh)
    dims = {d.table: narrow_dimension(dimension_keys(staging, d), d) for d in DIMENSIONS}
    return fact_join_fanout(staging, dims)


def run_conform_permit_types(spark: SparkSession, folder: str) -> DataFrame:
    """Staged permits fitted to the warehouse's column types."""
    return conform_permit_types(clean_permits(read_table(spark, folder, RAW_TABLE)))


def run_type_conformance_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Staged text values longer than their warehouse columns allow."""
    return type_conformance_violations(clean_permits(read_table(spark, folder, RAW_TABLE)))
