"""The streamed staging equals batch cleaning whatever the batch boundaries."""

from __future__ import annotations

import os
import time

from pyspark.sql import functions as F

from tessera.plans.permits import clean_permits, merge_permit_exports
from tessera.sources.tables import read_table
from tessera.sources.warehouse import Warehouse
from tessera.streaming.permit_stream import StreamedStaging, run_compact_permit_staging, stream_permit_staging

from .conftest import folder


def write_pieces(spark, raw, target: str, bounds: list[int]) -> None:
    """Cut ``raw`` into files of consecutive record ids, written in file order."""
    os.makedirs(target, exist_ok=True)
    for i in range(len(bounds) - 1):
        part = raw.where((F.col("OBJECTID") > bounds[i]) & (F.col("OBJECTID") <= bounds[i + 1]))
        tmp = f"{target}/_piece{i}"
        part.coalesce(1).write.parquet(tmp)
        name = next(f for f in os.listdir(tmp) if f.endswith(".parquet"))
        os.link(f"{tmp}/{name}", f"{target}/building_permits_part{i:02d}.parquet")
        time.sleep(1.05)


def test_stream_in_pieces_equals_batch_and_resumes(spark, scratch_dir):
    raw = read_table(spark, folder("odd"), "building_permits")
    pieces = f"{scratch_dir}/stream_pieces"
    write_pieces(spark, raw, pieces, [0, 900, 2100, 3000, 10**12])
    wh = Warehouse(spark, "stream_test", f"{scratch_dir}/wh")
    out = stream_permit_staging(spark, pieces, wh, source_glob="building_permits_part*.parquet",
                                max_files_per_trigger=1)
    expected = clean_permits(raw)
    assert out.count() == expected.count()
    assert out.exceptAll(expected).count() == 0 and expected.exceptAll(out).count() == 0
    again = stream_permit_staging(spark, pieces, wh, source_glob="building_permits_part*.parquet",
                                  max_files_per_trigger=1)
    assert again.count() == expected.count()


def test_stream_resumes_after_a_stop_with_new_files(spark, scratch_dir):
    raw = read_table(spark, folder("odd"), "building_permits")
    pieces = f"{scratch_dir}/stream_resume"
    wh = Warehouse(spark, "stream_resume", f"{scratch_dir}/wh")
    glob = "building_permits_part*.parquet"
    write_pieces(spark, raw.where(F.col("OBJECTID") <= 2000), pieces, [0, 1000, 2000])
    partial = stream_permit_staging(spark, pieces, wh, source_glob=glob, max_files_per_trigger=1)
    assert partial.count() == clean_permits(raw.where(F.col("OBJECTID") <= 2000)).count()
    later = f"{scratch_dir}/stream_resume_later"
    write_pieces(spark, raw.where(F.col("OBJECTID") > 2000), later, [2000, 3500, 10**12])
    for name in sorted(os.listdir(later)):
        if name.endswith(".parquet"):
            os.link(f"{later}/{name}", f"{pieces}/{name.replace('part0', 'part1')}")
    resumed = stream_permit_staging(spark, pieces, wh, source_glob=glob, max_files_per_trigger=1)
    expected = clean_permits(raw)
    assert resumed.exceptAll(expected).count() == 0 and expected.exceptAll(resumed).count() == 0


def test_stream_reads_a_folder_of_part_files_and_adds_only_new_rows(spark, scratch_dir):
    raw = read_table(spark, folder("odd"), "building_permits")
    source = f"{scratch_dir}/stream_parts"
    table = f"{source}/building_permits.parquet"
    wh = Warehouse(spark, "stream_parts", f"{scratch_dir}/wh")
    raw.where(F.col("OBJECTID") <= 2000).repartition(3).write.parquet(table)
    stream_permit_staging(spark, source, wh)
    raw.where(F.col("OBJECTID") > 2000).repartition(2).write.mode("append").parquet(table)
    # Another handle on the same folder, as a new session would have.
    out = stream_permit_staging(spark, source, Warehouse(spark, "stream_parts", f"{scratch_dir}/wh"))
    expected = clean_permits(raw)
    assert out.exceptAll(expected).count() == 0 and expected.exceptAll(out).count() == 0
    changes = spark.read.parquet(f"{wh.folder}/permit_staging/run_0/changes")
    later = raw.where(F.col("OBJECTID") > 2000)
    assert changes.where("batch = 1").count() == clean_permits(later).count()


def test_a_replaced_file_starts_the_stream_over(spark, scratch_dir):
    raw = read_table(spark, folder("sf0.001"), "building_permits")
    source = f"{scratch_dir}/stream_replaced"
    wh = Warehouse(spark, "stream_replaced", f"{scratch_dir}/wh")
    half = raw.where("OBJECTID % 2 = 0")
    half.write.parquet(f"{source}/building_permits.parquet")
    assert stream_permit_staging(spark, source, wh).count() == clean_permits(half).count()
    raw.coalesce(1).write.mode("overwrite").parquet(f"{source}/building_permits.parquet")
    out = stream_permit_staging(spark, source, wh)
    assert out.exceptAll(clean_permits(raw)).count() == 0 and out.count() == clean_permits(raw).count()


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_compaction_keeps_the_rows_and_lets_the_stream_go_on(spark, scratch_dir):
    raw, updates = (read_table(spark, folder("odd"), t) for t in ("building_permits", "permit_updates"))
    source = f"{scratch_dir}/compacted"
    for name, df in (("building_permits", raw), ("permit_updates", updates.where("OBJECTID % 2 = 0"))):
        df.repartition(3).write.parquet(f"{source}/{name}.parquet")
    staging = StreamedStaging(spark, f"{scratch_dir}/compacted_table")
    staging.add(f"{source}/building_permits.parquet", max_files_per_trigger=1)
    staging.add(f"{source}/permit_updates.parquet", 1, raw, 1)
    expected = merge_permit_exports(raw, updates.where("OBJECTID % 2 = 0"))
    reading, before = staging.read(), staging.records().count()
    assert same(staging.read(), expected) and before > expected.count()
    staging.compact()
    assert staging.records().count() == expected.count() and same(staging.read(), expected)
    assert reading.count() == expected.count()
    commit = staging.committed()
    staging.compact()
    assert staging.committed() == commit
    updates.where("OBJECTID % 2 = 1").write.mode("append").parquet(f"{source}/permit_updates.parquet")
    staging.add(f"{source}/permit_updates.parquet", 1, raw, 1)
    assert same(staging.read(), merge_permit_exports(raw, updates))
    staging.compact()
    assert same(staging.read(), merge_permit_exports(raw, updates)) and staging.records().count() == staging.read().count()


def test_compaction_report(spark, scratch_dir):
    first = run_compact_permit_staging(spark, folder("sf0.001"), f"{scratch_dir}/wh").first()
    merged = merge_permit_exports(*(read_table(spark, folder("sf0.001"), t) for t in ("building_permits", "permit_updates")))
    assert first.permits == first.stored_after == merged.count() <= first.stored_before
