"""Warehouse semantics on small staged frames built here, and plan shape."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import types as T

from tessera.plans.permits import STAGING_COLUMNS
from tessera.plans.warehouse import (
    DIMENSIONS, KeyViolation, build_permit_warehouse, dimension_keys, fact_permits,
    narrow_dimension, permit_dates, permits_missing_from_fact, zoning_unique_violations,
)
from tessera.sources.warehouse import Warehouse

TYPES = {
    "permit_number": T.LongType(), "community_reporting_area_number": T.DoubleType(),
    "council_district": T.LongType(), "longitude": T.DoubleType(), "latitude": T.DoubleType(),
    "new_units_permitted": T.LongType(), "demolished_units_permitted": T.LongType(),
    "net_units_permitted": T.LongType(), "sleeping_rooms_permitted": T.LongType(),
    "unit_mismatch": T.BooleanType(), "application_date": T.TimestampNTZType(),
    "permit_issued_date": T.TimestampNTZType(), "permit_final_date": T.TimestampNTZType(),
    "quarter_issued": T.LongType(), "quarter_final": T.LongType(),
    "development_site_sqft": T.DoubleType(),
}
SCHEMA = T.StructType([T.StructField(c, TYPES.get(c, T.StringType())) for c in STAGING_COLUMNS])
# Made-up staged permits (addresses, neighborhoods) for these tests only.
BASE = {"permit_stage": "Issued", "type_of_permit": "New", "zoning_primary_zone": "RS-5",
        "zoning_reported_zone": "RS-5", "zoning_classification": "SF",
        "dwelling_unit_type": "Single Family", "dwelling_unit_type_code": "SF",
        "condo_parcel_or_plat": "N", "new_units_permitted": 1, "demolished_units_permitted": 0,
        "net_units_permitted": 1, "unit_mismatch": False,
        "permit_issued_date": dt.datetime(2020, 5, 1, 13, 30), "quarter_issued": 2}


def staged(spark, *rows):
    return spark.createDataFrame([tuple({**BASE, **r}.get(c) for c in STAGING_COLUMNS)
                                  for r in rows], SCHEMA)


def frames(staging):
    keys = {d.table: dimension_keys(staging, d) for d in DIMENSIONS}
    dims = {d.table: narrow_dimension(keys[d.table], d) for d in DIMENSIONS}
    return keys, dims


def test_shared_address_in_two_neighborhoods_gives_one_row_each(spark):
    staging = staged(spark,
                     {"permit_number": 1, "project_address": "1 Main St", "neighborhood": "North"},
                     {"permit_number": 2, "project_address": "1 MAIN ST", "neighborhood": "South"},
                     {"permit_number": 3, "project_address": None, "neighborhood": "North"})
    keys, dims = frames(staging)
    fact = fact_permits(staging, keys).collect()
    assert sorted(r.permit_number for r in fact) == [1, 2]
    assert len({r.location_id for r in fact}) == 2
    assert permit_dates(staging).count() == 3
    missing = permits_missing_from_fact(staging).collect()
    assert [(r.permit_number, list(r.null_columns)) for r in missing] == [(3, ["project_address"])]
    dates = permit_dates(staging).where("permit_number = 1").first()
    assert dates.issued_date == dt.date(2020, 5, 1)


def test_case_variants_share_a_dimension_row(spark):
    staging = staged(spark,
                     {"permit_number": 1, "project_address": "a", "zoning_classification": "C"},
                     {"permit_number": 2, "project_address": "b", "zoning_classification": "c"})
    keys, dims = frames(staging)
    zoning = dims["zoning_dim"].collect()
    assert [r.zoning_classification for r in zoning] == ["C"]
    assert {r.zoning_id for r in fact_permits(staging, keys).collect()} == {zoning[0].zoning_id}


def test_condo_flag_cut_keeps_both_rows(spark):
    staging = staged(spark, {"permit_number": 1, "project_address": "a", "condo_parcel_or_plat": "Yes"},
                     {"permit_number": 2, "project_address": "b", "condo_parcel_or_plat": "Y"})
    _, dims = frames(staging)
    rows = dims["dwelling_unit_dim"].collect()
    assert sorted(r.condo_parcel_or_plat for r in rows) == ["Y", "Y"]
    assert len({r.dwelling_unit_id for r in rows}) == 2


def test_repeated_zoning_pair_is_a_unique_key_violation(spark):
    staging = staged(spark, {"permit_number": 1, "project_address": "a", "zoning_category": "x"},
                     {"permit_number": 2, "project_address": "b", "zoning_category": "y"})
    _, dims = frames(staging)
    assert zoning_unique_violations(dims["zoning_dim"]).count() == 1


def test_build_publishes_and_is_rerunnable(spark, scratch_dir):
    from .conftest import folder
    from tessera.sources.tables import read_table
    raw = read_table(spark, folder("sf0.001"), "building_permits")
    wh = Warehouse(spark, "rerun_check", scratch_dir + "/wh")
    wh.ensure_namespace()
    first = {r.table_name: r.row_count for r in build_permit_warehouse(wh, raw).collect()}
    second = {r.table_name: r.row_count for r in build_permit_warehouse(wh, raw).collect()}
    assert first == second
    assert wh.read("fact_permits").count() == first["fact_permits"]


def test_odd_tables_fail_the_load(spark, scratch_dir):
    from .conftest import folder
    from tessera.sources.tables import read_table
    raw = read_table(spark, folder("odd"), "building_permits")
    wh = Warehouse(spark, "odd_check", scratch_dir + "/wh")
    wh.ensure_namespace()
    with pytest.raises(KeyViolation):
        build_permit_warehouse(wh, raw)
    assert not wh.exists("fact_permits")


def test_key_match_takes_the_lowest_id_of_a_shared_address(spark):
    staging = staged(spark,
                     {"permit_number": 1, "project_address": "1 Main St", "neighborhood": "North"},
                     {"permit_number": 2, "project_address": "1 main st", "neighborhood": "South"})
    keys, _ = frames(staging)
    by_row = {r.permit_number: r.location_id for r in fact_permits(staging, keys).collect()}
    by_key = {r.permit_number: r.location_id for r in fact_permits(staging, keys, "key").collect()}
    assert len(set(by_row.values())) == 2
    assert set(by_key.values()) == {min(by_row.values())}
