"""Reading the raw Parquet tables a job receives."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def table_path(folder: str, name: str) -> str:
    """Path of ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str,
               schema: T.StructType | str | None = None) -> DataFrame:
    """Read ``<folder>/<name>.parquet``.

    With a schema the columns are read as declared (Parquet resolves them by
    name); otherwise the file's own schema is used.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def _csv_reader(spark: SparkSession) -> DataFrameReader:
    # A file whose header differs from the schema fails instead of shifting columns.
    return spark.read.option("header", True).option("escape", '"').option("enforceSchema", False)


def csv_header(spark: SparkSession, path: str) -> list[str]:
    """Column names of delimited text, from its first line."""
    return _csv_reader(spark).csv(path).columns


def read_csv(spark: SparkSession, path: str,
             schema: T.StructType | str | None = None) -> DataFrame:
    """Read delimited text with a header row.

    Pass a schema in production; without one the types are inferred, which
    costs an extra pass over the data.
    """
    reader = _csv_reader(spark)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def read_csv_lines(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Typed columns of delimited text, and for every data line its ``line`` and ``problem``.

    No line is lost or shifted: one with another number of fields than the header, or
    with a field that is not of its declared type, keeps its text and says what is
    wrong; ``problem`` is NULL otherwise.  An empty field is NULL.  Every file starts
    with the same header; columns are matched by name, and undeclared ones are ignored.
    """
    header = csv_header(spark, path)
    missing = [f.name for f in schema.fields if f.name not in header]
    if missing:
        raise ValueError(f"{path} has no columns {missing}")
    names = [f"_c{i}" for i in range(len(header))]
    fields = ", ".join(f"{n} string" for n in names)
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_misfit", "escape": '"'}
    parsed = spark.read.text(path).select(F.col("value").alias("line"), F.from_csv("value", f"{fields}, _misfit string", options).alias("_f"))
    is_header = F.lit(True)
    for n, c in zip(names, header):
        is_header = is_header & F.col(f"_f.{n}").eqNullSafe(F.lit(c))
    lines = parsed.where(~is_header)
    text = {f.name: F.nullif(F.trim(F.col(f"_f._c{header.index(f.name)}")), F.lit("")) for f in schema.fields}
    typed = {f.name: text[f.name].try_cast(f.dataType) for f in schema.fields}
    misfit = F.col("_f").isNull() | F.col("_f._misfit").isNotNull() | (F.col("line") == "")
    problem = F.when(misfit, f"not {len(header)} fields")
    for f in schema.fields:
        problem = problem.when(text[f.name].isNotNull() & typed[f.name].isNull(), f"{f.name} is not of type {f.dataType.simpleString()}")
    return lines.select(*[c.alias(name) for name, c in typed.items()], "line", problem.alias("problem"))


def source_version(spark: SparkSession, path: str) -> str:
    """A name for the present state of a raw table: its files' paths, sizes and times.

    Read through the binary-file source with only its metadata columns and reduced
    where it is read, so neither contents nor listing reach one place.
    """
    files = spark.read.format("binaryFile").load(path)
    row = files.select(F.xxhash64("path", "length", "modificationTime").alias("h")).agg(
        F.count("*").alias("n"), F.expr("bit_xor(h)").alias("x"), F.expr("bit_xor(xxhash64(h))").alias("y")).first()
    return f"{row['n']}_{(row['x'] or 0) & (2**64 - 1):016x}{(row['y'] or 0) & (2**64 - 1):016x}"
