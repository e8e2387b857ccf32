"""Export changes, processing times, price growth and the demolition correlation on hand-worked rows, made up for the test."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tessera.plans.permit_reports import demolition_growth_correlation, permit_processing_times, units_under_construction
from tessera.plans.permits import clean_permits, merge_permit_exports, permit_export_changes
from tessera.plans.prices import region_price_growth
from tessera.plans.warehouse import DIMENSIONS, dimension_keys, fact_permits, narrow_dimension
from tessera.sources.tables import read_table

from .conftest import folder
from .test_warehouse import staged


def raw_permits(spark, *changes):
    """Rows of the export's own layout: a real record's columns with some values set."""
    row = read_table(spark, folder("sf0.001"), "building_permits").limit(1)
    base = {"Issued_Date": "2020-05-01", "Neighborhood": "North", "Latitude": 1.0, "New_Units_Permitted": 1}
    parts = [row.withColumns({c: F.lit(v).cast(row.schema[c].dataType) for c, v in {**base, **change}.items()}) for change in changes]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def test_changes_name_the_columns_that_differ(spark):
    base = raw_permits(spark, {"OBJECTID": 1, "Permit_Number": 1}, {"OBJECTID": 2, "Permit_Number": 2, "Latitude": float("nan")},
                       {"OBJECTID": 3, "Permit_Number": None}, {"OBJECTID": 4, "Permit_Number": 4}, {"OBJECTID": 5, "Permit_Number": 4, "Neighborhood": "South"})
    later = raw_permits(spark, {"OBJECTID": 4, "Permit_Number": 4},
                        {"OBJECTID": 11, "Permit_Number": 1, "Neighborhood": "north", "New_Units_Permitted": None},
                        {"OBJECTID": 12, "Permit_Number": 2, "Latitude": float("nan"), "Sort": 99},
                        {"OBJECTID": 13, "Permit_Number": None, "Latitude": 2.0}, {"OBJECTID": 14, "Permit_Number": 7},
                        {"OBJECTID": 15, "Permit_Number": 8, "Issued_Date": "2003-01-01"})
    got = {r.permit_number: (r.change, r.changed_columns) for r in permit_export_changes(base, later).collect()}
    mismatch = [] if clean_permits(base).where("permit_number = 1").first().unit_mismatch else ["unit_mismatch"]
    assert got == {1: ("revised", ["neighborhood", "new_units_permitted", *mismatch]), None: ("revised", ["latitude"]), 7: ("added", None)}
    assert permit_export_changes(base, base).count() == 0


def test_changes_are_the_difference_of_both_stagings(spark):
    base, later = (read_table(spark, folder("odd"), t) for t in ("building_permits", "permit_updates"))
    before, after = clean_permits(base), merge_permit_exports(base, later)
    changed = {r.permit_number for r in after.exceptAll(before).select("permit_number").collect()}
    got = permit_export_changes(base, later).collect()
    assert {r.permit_number for r in got} == changed and len(got) == len(changed)
    known = {r.permit_number for r in before.select("permit_number").collect()}
    assert all((r.change == "added") == (r.permit_number not in known) for r in got)


def test_processing_times(spark):
    day = lambda d, hour=0: dt.datetime(2020, 3, d, hour)
    permit = lambda n, kind, applied, issued, final: {"permit_number": n, "type_of_permit": kind, "application_date": applied, "permit_issued_date": issued, "permit_final_date": final}
    rows = staged(spark, permit(1, "New", day(1, 23), day(2), day(30)), permit(2, "New", day(1), day(11), None), permit(3, "New", day(20), day(10), None),
                  permit(4, "New", day(1), day(3), day(4)), permit(5, "new", None, day(3), None), permit(None, None, day(1), day(1), day(2)),
                  permit(7, None, day(1), dt.datetime(2021, 3, 1), None))
    got = {(r[0], r[1]): tuple(r)[2:] for r in permit_processing_times(rows).collect()}
    # Days to issue of "New": -10, 1, 2, 10; to completion: 1, 28.
    assert got == {("New", 2020): (4, 1.5, 14.5), ("new", 2020): (1, None, None), (None, 2020): (1, 0.0, 1.0), (None, 2021): (1, 365.0, None)}


def test_growth_leaves_gaps_open(spark):
    columns = "Region string, January_2012 double, February_2012 double, January_2013 double, February_2013 double, March_2013 double, January_2015 double, Note double"
    rows = [("A", 100.0, None, 110.0, 120.0, 5.0, 9.0, 1.0), ("A", 100.0, None, 110.0, 120.0, 5.0, 9.0, 1.0), ("A ", 0.0, 50.0, 10.0, 25.0, 1.0, 1.0, 1.0),
            ("B", float("nan"), 4.0, 3.0, float("nan"), None, None, None)]
    got = sorted(tuple(r) for r in region_price_growth(spark.createDataFrame(rows, columns)).collect())
    january, february = dt.datetime(2013, 1, 1), dt.datetime(2013, 2, 1)
    assert [(*r[:4], None if r[4] is None else round(r[4], 12)) for r in got] == [
        ("A", january, 110.0, 100.0, 0.1), ("A ", january, 10.0, 0.0, None), ("A ", february, 25.0, 50.0, -0.5)]
    assert region_price_growth(spark.createDataFrame([("A", 1.0)], "Region string, January_2012 double")).collect() == []


def test_each_neighborhood_counts_once(spark):
    units = [("C", "n1", 1, 10), ("c", "N1", 1, 10), ("C", "n2", 4, 35), ("C", "n3", 6, 60), ("C", "n4", None, 99), ("C", None, 0, 5),
             ("R", "n1", 1, 1), ("R", "n2", 1, 7), ("M", "n1", 3, 3)]
    staging = staged(spark, *[{"permit_number": i, "project_address": f"{i} Oak", "zoning_classification": z, "zoning_primary_zone": z.upper(), "neighborhood": n,
                               "demolished_units_permitted": gone, "new_units_permitted": new} for i, (z, n, gone, new) in enumerate(units)])
    keys = {d.table: dimension_keys(staging, d) for d in DIMENSIONS}
    tables = {**{d.table: narrow_dimension(keys[d.table], d) for d in DIMENSIONS}, "fact_permits": fact_permits(staging, keys)}
    got = {r.zoning_classification: (r.neighborhoods, r.correlation) for r in demolition_growth_correlation(tables).collect()}
    # Totals of C by neighborhood: (2, 20), (4, 35), (6, 60) and, without a name, (0, 5).
    gone, new = [2, 4, 6, 0], [20, 35, 60, 5]
    mean = lambda x: sum(x) / len(x)
    cross = sum((a - mean(gone)) * (b - mean(new)) for a, b in zip(gone, new))
    spread = (sum((a - mean(gone)) ** 2 for a in gone) * sum((b - mean(new)) ** 2 for b in new)) ** 0.5
    assert got["C"][0] == 4 and abs(got["C"][1] - cross / spread) < 1e-12
    assert got["R"] == (2, None) and got["M"] == (1, None)


def test_open_units_follow_issue_and_completion(spark):
    day = lambda month, d=5: dt.datetime(2020, month, d)
    permit = lambda n, place, issued, final, units, stage="Issued": {
        "permit_number": n, "neighborhood": place, "permit_issued_date": issued, "permit_final_date": final, "new_units_permitted": units, "permit_stage": stage}
    rows = staged(spark, permit(1, "North", day(1), day(3), 10), permit(2, "north", day(1), None, None, None), permit(3, "North", day(3), day(3, 1), 4),
                  permit(4, "North", day(6), day(2), 7), permit(5, "North", day(4), None, 99, "CANCELED"), permit(6, None, day(5), None, 2))
    got = {(r[0], r[1].month): tuple(r)[2:] for r in units_under_construction(rows).collect()}
    assert got == {("North", 1): (10, 0, 2, 10), ("North", 2): (0, 7, 2, 10), ("North", 3): (4, 14, 1, 0), ("North", 6): (7, 0, 1, 0), (None, 5): (2, 0, 1, 2)}
