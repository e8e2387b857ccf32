"""Spreadsheet hand-off as Spark jobs: partitioned export and folder ingest.

Export: rows are numbered inside each partition value and cut into groups of
at most one sheet of rows.  Spark sorts the rows by workbook, and tasks write them
one after another straight to the output folder, so a task holds a batch of rows
and never a sheet.  The job returns a manifest.  Ingest:
the binary-file source lists the workbooks and each task parses whole files as
streams, emitting typed rows with the file and row they came from, a bounded number
of cells at a time.  The folders must be ones every executor can reach (a shared or
object-store path); ``pyarrow.fs`` resolves them from their URIs.  A folder that only
Spark can read is ingested too, but each of its workbooks is then held whole.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from itertools import chain, groupby, islice

import pandas as pd
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.relational import number_within
from tessera.session import checkpoint_root
from tessera.sources.xlsx import SHEET_ROWS, read_workbook, write_workbook
from tessera.tasks import ship_by_value

ship_by_value(__name__)

MANIFEST_SCHEMA = "partition string, workbook int, rows bigint, path string"


def _filesystem(uri: str):
    """The filesystem and path of ``uri``; plain and ``file:`` paths are local."""
    if uri.startswith("file:"):
        path = uri[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
        return pafs.LocalFileSystem(), path
    if "://" not in uri:
        return pafs.LocalFileSystem(), uri
    return pafs.FileSystem.from_uri(uri)


def export_workbooks(df: DataFrame, folder: str, partition: Column | None,
                     key_cols: Sequence[str], prefix: str = "part",
                     sheet_rows: int = SHEET_ROWS - 1) -> DataFrame:
    """Write ``df`` as workbooks, one or more per value of ``partition``.

    ``key_cols`` identify a row inside a partition; they fix which rows share a
    workbook.  Each workbook has a header row with ``df``'s columns in order,
    then at most ``sheet_rows`` rows, all full but the last of a partition.
    Writes once, at the call, and returns the stored manifest: partition value (as text), workbook number, rows and
    path.
    """
    columns = df.columns
    part = partition.cast("string") if partition is not None else F.lit("all")
    keyed = df.withColumn("_partition", part)
    numbered = number_within(keyed, "_n", ["_partition"], list(key_cols))
    grouped = numbered.withColumn("_workbook", ((F.col("_n") - 1) / sheet_rows).cast("int") + 1)
    base = folder.rstrip("/")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = _filesystem(base)
        fs.create_dir(root, recursive=True)
        rows = chain.from_iterable(zip(*(c.to_pylist() for c in batch.columns)) for batch in batches)
        for (partition, workbook), members in groupby(rows, key=lambda row: row[:2]):
            path = f"{root}/{prefix}={partition}_workbook={workbook}.xlsx"
            # Attempts of one task never write the same file; the last to finish gives it its name.
            attempt = f"{path}.{uuid.uuid4().hex}"
            with fs.open_output_stream(attempt) as out:
                n = write_workbook(out, columns, (row[2:] for row in members))
            fs.move(attempt, path)
            full = path if isinstance(fs, pafs.LocalFileSystem) else base.split("://")[0] + "://" + path
            yield pa.RecordBatch.from_arrays(
                [pa.array([partition], pa.string()), pa.array([workbook], pa.int32()), pa.array([n], pa.int64()),
                 pa.array([full], pa.string())], ["partition", "workbook", "rows", "path"])

    ordered = (grouped.repartition("_partition", "_workbook").sortWithinPartitions("_partition", "_workbook", "_n")
               .select("_partition", "_workbook", *[F.col("`" + c.replace("`", "``") + "`") for c in columns]))
    manifest = ordered.mapInArrow(write, MANIFEST_SCHEMA)
    checkpoint_root(df.sparkSession)
    return manifest.checkpoint()


def _convert(values: list, dtype: T.DataType):
    out = []
    for v in values:
        if v is None or v == "":
            out.append(None)
        elif isinstance(dtype, T.StringType):
            out.append(v.strftime("%Y-%m-%d %H:%M:%S") if hasattr(v, "strftime") else
                       (str(int(v)) if isinstance(v, float) and v.is_integer() else str(v)))
        elif isinstance(dtype, (T.LongType, T.IntegerType)):
            out.append(int(v) if not isinstance(v, str) else int(float(v)))
        elif isinstance(dtype, T.DoubleType):
            out.append(float(v) if not hasattr(v, "strftime") else None)
        elif isinstance(dtype, T.BooleanType):
            out.append(bool(v))
        elif isinstance(dtype, (T.TimestampNTZType, T.TimestampType, T.DateType)):
            out.append(v if hasattr(v, "strftime") else None)
        else:
            out.append(v)
    return out


def _workbook_files(spark: SparkSession, path: str, glob: str) -> DataFrame:
    """The workbooks under ``path``: their paths, and their contents where only Spark can read them."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
             .option("recursiveFileLookup", "true").load(path))
    try:
        _filesystem(path)
    except (pa.ArrowException, OSError):
        return files.select("path", "content")
    return files.select("path")


def _opened(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[str, Iterator[list]]]:
    """Path and rows of each workbook; a file is closed when the next one is asked for."""
    for pdf in batches:
        for i, file_path in enumerate(pdf["path"]):
            if "content" in pdf:
                yield file_path, read_workbook(bytes(pdf["content"].iloc[i]))
                continue
            fs, name = _filesystem(file_path)
            with fs.open_input_file(name) as stream:
                yield file_path, read_workbook(stream)


def read_workbooks(spark: SparkSession, path: str, schema: T.StructType,
                   glob: str = "*.xlsx", batch_cells: int = 500_000) -> DataFrame:
    """Read the first sheet (header row first) of every workbook under ``path``.

    Columns are matched to ``schema`` by header; absent headers give NULL.
    Adds ``source_file`` and ``source_row`` (the sheet row, 2 for the first
    data row).  Each file is parsed by one task, which holds about ``batch_cells``
    cells at a time, however wide and long the sheet is.
    """
    out_schema = T.StructType(list(schema.fields) + [
        T.StructField("source_file", T.StringType()), T.StructField("source_row", T.LongType())])
    names = [f.name for f in schema.fields]

    def parse(batches):
        for file_path, rows in _opened(batches):
            header = next(rows, [])
            where = {str(h): i for i, h in enumerate(header) if h is not None}
            batch_rows = max(1, batch_cells // max(len(header), len(names), 1))
            numbered = enumerate(rows, start=2)
            while buffer := list(islice(numbered, batch_rows)):
                yield _frame(buffer, where, schema, names, file_path)

    return _workbook_files(spark, path, glob).mapInPandas(parse, out_schema)


def workbook_headers(spark: SparkSession, path: str, glob: str = "*.xlsx") -> list[str]:
    """Every header found in any workbook under ``path``, in sheet order.

    Each task reads the first row of its files; only the distinct headers, ordered
    by their leftmost position and then by name, reach the driver.
    """
    def headers(batches):
        for _, rows in _opened(batches):
            found = [(i, str(h)) for i, h in enumerate(next(rows, [])) if h is not None]
            yield pd.DataFrame(found, columns=["position", "header"])

    found = _workbook_files(spark, path, glob).mapInPandas(headers, "position int, header string")
    ordered = found.groupBy("header").agg(F.min("position").alias("position")).orderBy("position", "header")
    names = [r["header"] for r in ordered.collect()]
    if not names:
        raise FileNotFoundError(f"no workbook with a header under {path}")
    return names


def _frame(buffer, where, schema, names, file_path) -> pd.DataFrame:
    cols = {}
    for f in schema.fields:
        i = where.get(f.name)
        raw = [(row[i] if i is not None and i < len(row) else None) for _, row in buffer]
        cols[f.name] = pd.Series(_convert(raw, f.dataType), dtype=object)
    cols["source_file"] = [file_path] * len(buffer)
    cols["source_row"] = [n for n, _ in buffer]
    return pd.DataFrame(cols, columns=[*names, "source_file", "source_row"])
