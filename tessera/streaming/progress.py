"""Stream progress that notices replaced source files.

Spark remembers which files a stream has read by their paths alone, so a file replaced
under its old name would never be read again.  Here each stream also keeps the size and
time of every file it has seen.  As long as those files stay as they were, a stream goes
on where it stopped and reads only new ones; once one changed or vanished, it starts
over in a new place, and readers of the old results are not disturbed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.warehouse import Warehouse

FILE_STATE = ["path", "length", "modificationTime"]


def _files(spark: SparkSession, source: str) -> DataFrame:
    """Path, size and time of the source's files, without reading them."""
    return spark.read.format("binaryFile").load(source).select(*FILE_STATE)


def stream_folder(wh: Warehouse, name: str, source: str) -> str:
    """Where stream ``name`` keeps its progress and results for ``source`` as it is now."""
    spark, state = wh.spark, f"{wh.folder}/{name}"
    seen_path, found = f"{state}/seen_files", _files(wh.spark, source)
    run = 0
    if wh.path_exists(seen_path):
        seen = spark.read.parquet(seen_path)
        run = seen.agg(F.max("run")).first()[0] or 0
        known = seen.where(F.col("run") == run).select(*FILE_STATE)
        if known.join(found, FILE_STATE, "left_anti").limit(1).count():
            run += 1
        else:
            found = found.join(known, FILE_STATE, "left_anti")
    found.withColumn("run", F.lit(run)).write.mode("append").parquet(seen_path)
    return f"{state}/run_{run}"
