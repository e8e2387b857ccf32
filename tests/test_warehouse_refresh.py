"""Type conformance and the refresh of a published warehouse, on made-up staged permits."""

from __future__ import annotations

import pytest

from tessera.operators.conform import conform_types
from tessera.plans import permit_reports
from tessera.plans.warehouse import (
    KeyViolation, conform_permit_types, dimension_keys, load_warehouse, refresh_permit_warehouse,
    run_refresh_permit_warehouse,
)
from tessera.sources.warehouse import Warehouse

from .conftest import folder
from .test_warehouse import staged

FIRST = [{"permit_number": 1, "project_address": "1 Oak St", "neighborhood": "North"},
         {"permit_number": 2, "project_address": "2 Oak St", "neighborhood": "North", "zoning_primary_zone": "C1"},
         {"permit_number": None, "project_address": "3 Oak St"}]
# Permit 1 moves, permit 2 keeps its site in another spelling, permit 3 is new.
LATER = [{"permit_number": 1, "project_address": "9 Elm St", "neighborhood": "North", "new_units_permitted": 2**40},
         {"permit_number": 2, "project_address": "2 OAK ST", "neighborhood": "north", "zoning_primary_zone": "C1"},
         {"permit_number": 3, "project_address": "1 Oak St", "neighborhood": "North"},
         {"permit_number": None, "project_address": "3 Oak St"}]


def contents(wh):
    return {name: sorted(map(str, df.collect())) for name, df in wh.snapshot().items()}


def test_numbers_round_and_clamp(spark):
    rows = [("12.7", 5.7, "12.345"), ("-3.2", -2.5, "-0.005"), ("1e300", float("nan"), "2000"), ("abc", -1e300, "NaN"),
            (None, None, None), (" 7 ", 2147483647.4, "-1e40")]
    df = spark.createDataFrame(rows, "t string, x double, d string")
    got = conform_types(df, {"t": "int", "x": "int", "d": "decimal(5,2)"}, lenient=True).collect()
    assert [(r.t, r.x, None if r.d is None else str(r.d)) for r in got] == [
        (13, 6, "12.35"), (-3, -3, "-0.01"), (2147483647, None, "999.99"), (None, -2147483648, None), (None, None, None),
        (7, 2147483647, "-999.99")]
    assert conform_types(df.limit(1), {"t": "int", "x": "int"}).first()[:2] == (13, 6)


def test_conformed_permits_never_fail(spark):
    odd = staged(spark, {"permit_number": None, "project_address": "é" * 300, "net_units_permitted": -2**50, "longitude": -1234.5,
                         "latitude": 47.12345678, "community_reporting_area_number": float("nan"), "condo_parcel_or_plat": "Yes"})
    row = conform_permit_types(odd).first()
    assert (row.permit_number, len(row.project_address), row.net_units_permitted, row.condo_parcel_or_plat) == (None, 255, -2**31, "Y")
    assert (str(row.longitude), str(row.latitude), row.community_reporting_area_number) == ("-999.9999999", "47.1234568", None)


def test_refresh_keeps_ids_and_grows_dimensions(spark, scratch_dir):
    wh = Warehouse(spark, "refresh_check", f"{scratch_dir}/wh")
    first = load_warehouse(wh, staged(spark, *FIRST), dimension_keys)
    ids = {r.project_address: r.location_id for r in first["location_dim"].collect()}
    held = wh.snapshot()["fact_permits"]
    report = {r.table_name: tuple(r)[1:] for r in refresh_permit_warehouse(wh, staged(spark, *LATER)).collect()}
    assert report == {"permit_staging": (3, 1, 4), "permit_dates": (2, 1, 3), "fact_permits": (2, 1, 3), "location_dim": (3, 1, 4),
                      "zoning_dim": (2, 0, 2), "permit_type_dim": (1, 0, 1), "dwelling_unit_dim": (1, 0, 1)}
    tables = wh.snapshot()
    later = {r.project_address: r.location_id for r in tables["location_dim"].collect()}
    assert later == {**ids, "9 Elm St": 4}
    facts = {r.permit_number: r for r in tables["fact_permits"].collect()}
    assert {n: r.location_id for n, r in facts.items()} == {1: 4, 2: ids["2 Oak St"], 3: ids["1 Oak St"]}
    assert facts[1].new_units_permitted == 2**31 - 1
    # A reader that began before the refresh still sees the old tables.
    assert sorted(r.permit_number for r in held.collect()) == [1, 2]
    whole = contents(wh)
    again = refresh_permit_warehouse(wh, staged(spark, *LATER)).collect()
    assert all(r.rows_before == r.rows_after and r.rows_added == 0 for r in again) and contents(wh) == whole


def test_a_broken_key_or_a_faster_job_leaves_the_warehouse_whole(spark, scratch_dir):
    wh = Warehouse(spark, "refresh_broken", f"{scratch_dir}/wh")
    load_warehouse(wh, staged(spark, *FIRST), dimension_keys)
    number, paths = wh.committed()
    with pytest.raises(KeyViolation):
        refresh_permit_warehouse(wh, staged(spark, *FIRST, {"permit_number": 4, "project_address": "x", "zoning_category": "other"}))
    assert wh.committed() == (number, paths)
    wh.commit(paths, number)
    with pytest.raises(Exception, match="exist"):
        wh.commit({}, number)
    assert wh.committed() == (number + 1, paths)


def test_no_rows_after_a_failed_load(spark):
    odd = folder("odd")
    assert run_refresh_permit_warehouse(spark, odd).collect() == []
    for report in (permit_reports.run_top_neighborhoods_by_dwelling, permit_reports.run_top_neighborhoods_by_zoning,
                   permit_reports.run_commercial_development, permit_reports.run_units_by_zoning_and_dwelling,
                   permit_reports.run_demolitions_by_zoning, permit_reports.run_units_by_neighborhood_and_year):
        assert report(spark, odd).collect() == []


def test_refresh_of_an_export(spark):
    first = run_refresh_permit_warehouse(spark, folder("sf0.001")).collect()
    assert run_refresh_permit_warehouse(spark, folder("sf0.001")).collect() == first
    assert len(first) == 7 and all(r.rows_after == r.rows_before + r.rows_added for r in first)
