"""Named Parquet tables in a warehouse namespace, and sets of tables that change as one.

Each write goes to a fresh version folder below the table's folder and only then is
the catalog entry pointed at it, so a stopped job leaves the published version
untouched and a rerun simply publishes a new one.

Tables that belong together are published by one commit: a small numbered file that
names the version folder of every table.  The newest commit is the current state, so
whoever reads it sees all tables of one load and never a mixture.  Old versions are
left in place for the owner of the warehouse to expire.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from tessera.session import warehouse_root


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def fresh_version() -> str:
    """A name no other version has."""
    return time.strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]


class TableSet:
    """Tables below one folder that are published together, by numbered commits."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def _files(self, path: str):
        """Hadoop's handle on the file system of ``path``, and the path."""
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        conf = self.spark._jsparkSession.sessionState().newHadoopConf()
        target = hadoop.Path(path)
        return target.getFileSystem(conf), target, hadoop.FileContext.getFileContext(target.toUri(), conf)

    def path_exists(self, path: str) -> bool:
        """Whether there is a file or folder at ``path``."""
        files, target, _ = self._files(path)
        return files.exists(target)

    def _newest_commit(self) -> int:
        files, folder, _ = self._files(f"{self.folder}/_commits")
        if not files.exists(folder):
            return 0
        names = [f.getPath().getName() for f in files.listStatus(folder)]
        return max((int(n[:-5]) for n in names if n[:-5].isdigit() and n.endswith(".json")), default=0)

    def commit(self, paths: dict[str, str], after: int | None = None) -> None:
        """Publish all tables of ``paths`` (name to version folder) as the current set, in one step.

        ``after`` is the commit the new one builds on.  If another job has committed
        since, this one fails and leaves that job's tables in place.
        """
        number = (self._newest_commit() if after is None else after) + 1
        files, draft, context = self._files(f"{self.folder}/_commits/.{uuid.uuid4().hex}")
        stream = files.create(draft, False)
        stream.write(bytearray(json.dumps(paths), "utf-8"))
        stream.close()
        final = self._files(f"{self.folder}/_commits/{number:012d}.json")[1]
        # Without the option to overwrite, the second of two jobs fails here.
        context.rename(draft, final, self.spark.sparkContext._gateway.new_array(
            self.spark._jvm.org.apache.hadoop.fs.Options.Rename, 0))

    def committed(self) -> tuple[int, dict[str, str]]:
        """Number of the newest commit and its tables' folders; 0 and none before the first."""
        number = self._newest_commit()
        if not number:
            return 0, {}
        text = self.spark.read.text(f"{self.folder}/_commits/{number:012d}.json", wholetext=True).first()[0]
        return number, json.loads(text)

    def snapshot(self) -> dict[str, DataFrame]:
        """The tables of the newest commit; they stay as they are while other jobs commit."""
        return {name: self.spark.read.parquet(path) for name, path in self.committed()[1].items()}


class Warehouse(TableSet):
    """A catalog namespace whose tables are Parquet folders under ``root``."""

    def __init__(self, spark: SparkSession, namespace: str, root: str | None = None):
        self.namespace = namespace
        self.root = (root or warehouse_root(spark)).rstrip("/")
        super().__init__(spark, f"{self.root}/{namespace}.db")
        self.run_id = fresh_version()

    # -- naming -----------------------------------------------------------
    def qualified(self, name: str) -> str:
        return f"{_quote(self.namespace)}.{_quote(name)}"

    def version_path(self, name: str, version: str | None = None) -> str:
        return f"{self.folder}/{name}/v_{version or fresh_version()}"

    # -- catalog ----------------------------------------------------------
    def ensure_namespace(self) -> None:
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote(self.namespace)} "
            f"LOCATION '{self.folder}'")

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.namespace}.{name}")

    def location(self, name: str) -> str:
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(name)}").collect()
        for row in rows:
            if row["col_name"] == "Location":
                return row["data_type"]
        raise KeyError(name)

    def point(self, name: str, path: str) -> None:
        """Make catalog table ``name`` read the Parquet folder at ``path``.

        An entry with the same columns is moved in one step; it is only created anew
        where there is none or the columns changed.
        """
        self.ensure_namespace()
        table = self.qualified(name)
        if self.exists(name):
            if self.read(name).schema == self.spark.read.parquet(path).schema:
                self.spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
                self.spark.sql(f"REFRESH TABLE {table}")
                return
            self.spark.sql(f"DROP TABLE {table}")
        self.spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{path}'")

    # -- data -------------------------------------------------------------
    def write_version(self, df: DataFrame, name: str, version: str | None = None,
                      partition_by: list[str] | None = None) -> str:
        """Write ``df`` as a new, not yet published, version; return its path."""
        path = self.version_path(name, version)
        writer = df.write.mode("overwrite").format("parquet")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(path)
        return path

    def publish(self, df: DataFrame, name: str,
                partition_by: list[str] | None = None) -> DataFrame:
        """Replace table ``name`` with ``df`` and return the published table."""
        path = self.write_version(df, name, partition_by=partition_by)
        self.point(name, path)
        return self.read(name)

    def append(self, df: DataFrame, name: str) -> DataFrame:
        """Append ``df`` to the published version of ``name``."""
        path = self.location(name)
        df.write.mode("append").format("parquet").save(path)
        self.spark.sql(f"REFRESH TABLE {self.qualified(name)}")
        return self.read(name)

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))
