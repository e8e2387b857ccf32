"""Permit staging maintained continuously from raw exports read as streams.

Each micro-batch is cleaned with the staging rules, reduced to the latest passing
record per permit and added to the staging table's changes, so a batch costs what
its own rows cost, however large the table has grown.  Reading the table keeps, per
permit, the last change in export and file order; the result does not depend on batch
boundaries, and replaying a batch after a stop replaces its own changes and no others.

Compaction merges the changes so far into one file set with a row per permit.  One
commit names that set and the batches it covers, so a reader sees either the changes or
what they were merged into, and a stream goes on undisturbed.

Changes and stream progress lie side by side below the warehouse folder, so a new
session resumes where the last one stopped, with or without a lasting catalog.  If a
source file was replaced, the stream starts over.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.cleaning import dedupe_keep_last
from tessera.plans.permits import (
    EXPORT_POSITION, ORDER_COLUMN, RAW_TABLE, STAGING_COLUMNS, UPDATES_TABLE, issued_permits, without_copies,
)
from tessera.sources.tables import table_path
from tessera.sources.warehouse import TableSet, Warehouse, fresh_version
from tessera.streaming.progress import stream_folder

ORDER = [EXPORT_POSITION, ORDER_COLUMN]


def latest_changes(raw: DataFrame) -> DataFrame:
    """The latest passing record per permit, with its place in file order."""
    return dedupe_keep_last(issued_permits(raw).select(ORDER_COLUMN, *STAGING_COLUMNS),
                            ["permit_number"], ORDER_COLUMN)


def source_pattern(folder: str, table: str, glob: str | None = None) -> str:
    """A pattern for an export: one file, or a folder of part files, of its usual name, or what ``glob`` matches."""
    # Written as a pattern, the path may name a single file as well as a folder.
    return f"{folder.rstrip('/')}/{glob or '{' + table + '.parquet}'}"


class StreamedStaging(TableSet):
    """The staging table in ``folder``: changes by export and batch, and what they were merged into."""

    def add(self, source: str, position: int = 0, earlier: DataFrame | None = None, max_files_per_trigger: int = 1000) -> None:
        """Stream the files of ``source`` not seen before into the table.

        Records of a higher ``position`` count as later than all of a lower one; copies
        of ``earlier`` exports' records change nothing.
        """
        changes = f"{self.folder}/changes/{EXPORT_POSITION}={position}"

        def add_changes(batch: DataFrame, epoch: int) -> None:
            fresh = batch if earlier is None else without_copies(earlier, batch)
            latest_changes(fresh).write.mode("overwrite").parquet(f"{changes}/batch={epoch}")

        query = (self.spark.readStream.schema(self.spark.read.parquet(source).schema)
                 .option("maxFilesPerTrigger", max_files_per_trigger).parquet(source)
                 .writeStream.foreachBatch(add_changes)
                 .option("checkpointLocation", f"{self.folder}/progress/{position}")
                 .trigger(availableNow=True).start())
        query.awaitTermination()

    def records(self) -> DataFrame:
        """All records the table consists of, superseded ones included, with their places."""
        held = self.committed()[1]
        covered = F.lit(-1)
        for position, batch in held.items():
            if position != "merged":
                covered = F.when(F.col(EXPORT_POSITION) == int(position), int(batch)).otherwise(covered)
        changes = self._changes().where(F.col("batch") > covered).select(*ORDER, *STAGING_COLUMNS)
        return changes.unionByName(self.spark.read.parquet(held["merged"])) if held else changes

    def _changes(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/changes")

    def latest(self) -> DataFrame:
        """The last record of every permit, with its place."""
        return dedupe_keep_last(self.records(), ["permit_number"], ORDER)

    def read(self) -> DataFrame:
        """The staging rows, one per permit."""
        return self.latest().select(*STAGING_COLUMNS)

    def compact(self) -> None:
        """Merge all complete batches; does nothing where there is none since the last time.

        The merged files replace the changes they cover for every reader that comes
        later.  The covered change files stay for readers that have begun.
        """
        number, held = self.committed()
        # Reads no column of the files, only the names of their folders.
        newest = {r[0]: r[1] for r in self._changes().groupBy(EXPORT_POSITION).agg(F.max("batch")).collect()}
        covers = {}
        for position, batch in newest.items():
            # Only a stream's last batch can still be in the making.
            done = self.path_exists(f"{self.folder}/changes/{EXPORT_POSITION}={position}/batch={batch}/_SUCCESS")
            covers[str(position)] = str(batch if done else batch - 1)
        if covers == {k: v for k, v in held.items() if k != "merged"}:
            return
        path = f"{self.folder}/merged/{fresh_version()}"
        self.latest().write.parquet(path)
        self.commit({"merged": path, **covers}, number)


def stream_permit_staging(spark: SparkSession, source_folder: str, wh: Warehouse,
                          table: str = "permit_staging", source_glob: str | None = None,
                          max_files_per_trigger: int = 1000) -> DataFrame:
    """Run the stream over the files available now and return the staging rows.

    Later runs process only files not seen before, unless one of those has changed.
    """
    source = source_pattern(source_folder, RAW_TABLE, source_glob)
    staging = StreamedStaging(spark, stream_folder(wh, table, source))
    staging.add(source, max_files_per_trigger=max_files_per_trigger)
    return staging.read()


def table_name(folder: str) -> str:
    """A staging table's name that belongs to one source folder."""
    return "permit_staging_" + hashlib.md5(table_path(folder, RAW_TABLE).encode()).hexdigest()[:8]


def run_stream_permit_staging(spark: SparkSession, folder: str,
                              warehouse_dir: str | None = None,
                              namespace: str = "permits_stream") -> DataFrame:
    """Stream the raw permit export of ``folder`` into continuously kept staging."""
    return stream_permit_staging(spark, folder, Warehouse(spark, namespace, warehouse_dir), table_name(folder))


def run_compact_permit_staging(spark: SparkSession, folder: str, warehouse_dir: str | None = None,
                               namespace: str = "permits_compacted", max_files_per_trigger: int = 1) -> DataFrame:
    """Stream both exports of ``folder`` into one staging table and compact it; report its records before and after."""
    base, later = (source_pattern(folder, t) for t in (RAW_TABLE, UPDATES_TABLE))
    both = f"{folder.rstrip('/')}/{{{RAW_TABLE}.parquet,{UPDATES_TABLE}.parquet}}"
    staging = StreamedStaging(spark, stream_folder(Warehouse(spark, namespace, warehouse_dir), table_name(folder), both))
    staging.add(base, 0, max_files_per_trigger=max_files_per_trigger)
    staging.add(later, 1, spark.read.parquet(base), max_files_per_trigger)
    before = staging.records().count()
    staging.compact()
    counts = (staging.read().count(), before, staging.records().count())
    return spark.createDataFrame([counts], "permits bigint, stored_before bigint, stored_after bigint")
