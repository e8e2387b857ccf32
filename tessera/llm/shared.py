"""Helpers the jobs of this subpackage share: scratch tables and spread-out lookups."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import checkpoint_root

SALTS = 256


class Scratch:
    """Parquet tables of one run below the cluster's checkpoint folder.

    A stored table cuts the lineage: a lost executor costs only the tasks it
    was running, never an earlier step.  ``drop`` removes tables this run wrote.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.root = f"{checkpoint_root(spark)}/tessera-{uuid.uuid4().hex}"
        self.paths: dict[int, str] = {}

    def store(self, df: DataFrame) -> DataFrame:
        path = f"{self.root}/{len(self.paths)}-{uuid.uuid4().hex[:8]}"
        df.write.parquet(path)
        stored = self.spark.read.schema(df.schema).parquet(path)
        self.paths[id(stored)] = path
        return stored

    def drop(self, *tables: DataFrame) -> None:
        for table in tables:
            path = self.paths.pop(id(table), None)
            if path:
                jvm = self.spark._jvm
                target = jvm.org.apache.hadoop.fs.Path(path)
                conf = self.spark._jsparkSession.sessionState().newHadoopConf()
                target.getFileSystem(conf).delete(target, True)


def salt_of(*columns: Column, salts: int = SALTS) -> Column:
    """A number from 0 to ``salts - 1`` that spreads rows of one key."""
    return F.pmod(F.xxhash64(*columns), F.lit(salts)).cast("int")


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores before it as no column of ``df`` has."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def with_looked_up(df: DataFrame, key: str, table: DataFrame, spread_by: Column) -> DataFrame:
    """``df`` left-joined to ``table``, which has one row per non-NULL ``key``.

    Rows of one key are spread over salts, and the key's row is sent to the salts
    that occur, so a key that most rows share is no single task's work.
    """
    salted = df.withColumn("_salt", salt_of(spread_by))
    sent = (salted.groupBy(key).agg(F.collect_set("_salt").alias("_salts")).join(table, key)
            .withColumn("_salt", F.explode("_salts")).drop("_salts"))
    return salted.join(sent, [key, "_salt"], "left").drop("_salt")


def with_group_value(df: DataFrame, key: str, value: Column, name: str,
                     spread_by: Column) -> DataFrame:
    """Add ``name``: the aggregate ``value`` over all rows sharing ``key``.

    A key may hold a third of all rows.  Rows are therefore spread over
    (key, salt) pairs; the aggregate is reduced before each shuffle and sent
    back only to the salts that occur, so no task gathers a whole key.
    A NULL key counts as one key.
    """
    salted = df.withColumn("_salt", salt_of(spread_by))
    totals = (salted.groupBy(F.col(key).alias("_key"))
              .agg(value.alias(name), F.collect_set("_salt").alias("_salts"))
              .select("_key", name, F.explode("_salts").alias("_to")))
    joined = salted.join(
        totals, F.col(key).eqNullSafe(F.col("_key")) & (F.col("_salt") == F.col("_to")), "left")
    return joined.drop("_salt", "_key", "_to")
