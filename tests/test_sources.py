"""Readers and the versioned warehouse writer."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tessera.sources.tables import read_csv
from tessera.sources.warehouse import Warehouse


def test_csv_round_trip_with_declared_schema(spark, scratch_dir):
    path = os.path.join(scratch_dir, "tx.csv")
    with open(path, "w") as f:
        # Made-up rows with a quoted comma and an empty cell.
        f.write('id,note,Amount,Class\n1,"a, b",2.5,0\n2,,NaN,1\n')
    df = read_csv(spark, path, "id long, note string, Amount double, Class int")
    rows = df.orderBy("id").collect()
    assert [(r.id, r.note, r.Class) for r in rows] == [(1, "a, b", 0), (2, None, 1)]
    assert rows[1].Amount != rows[1].Amount


def test_publish_replaces_and_keeps_old_versions(spark, scratch_dir):
    wh = Warehouse(spark, "versions", os.path.join(scratch_dir, "wh_versions"))
    first = wh.publish(spark.range(3), "t")
    assert first.count() == 3
    later = Warehouse(spark, "versions", os.path.join(scratch_dir, "wh_versions"))
    assert later.publish(spark.range(5).where(F.col("id") > 0), "t").count() == 4
    assert wh.read("t").count() == 4
    assert len(os.listdir(os.path.join(scratch_dir, "wh_versions", "versions.db", "t"))) == 2


def test_append_adds_to_the_published_version(spark, scratch_dir):
    wh = Warehouse(spark, "appends", os.path.join(scratch_dir, "wh_appends"))
    wh.publish(spark.range(2), "t")
    assert wh.append(spark.range(10, 12), "t").count() == 4
