"""Distinct, keyed lookups and key checks under insensitive text comparison."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.text import fold


def _q(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def _types(df: DataFrame) -> dict[str, T.DataType]:
    return {f.name: f.dataType for f in df.schema.fields}


def distinct_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct tuples of ``cols``; text equal up to case and accents, NULL = NULL.

    Each text column of a group is labelled with its smallest spelling in
    binary order, so the label is one of the group's spellings and does not
    depend on row order.  Partial aggregation runs before the shuffle, so a
    tuple shared by a large share of the rows costs no more than any other.
    """
    types = _types(df)
    text = [c for c in cols if isinstance(types[c], T.StringType)]
    # Text groups on its folded key and is labelled; other types group exactly.
    keys = [fold(_q(c), types[c]).alias("_k_" + c) if c in text else _q(c) for c in cols]
    grouped = df.groupBy(*keys).agg(*[F.min(_q(c)).alias(c) for c in text])
    return grouped.select(*[_q(c) for c in cols])


def hash_parts(df: DataFrame, cols: Sequence[str]) -> list[Column]:
    """Text for hashing a row: strings as they are, numbers as floor(x * 1e6).

    Flooring a scaled number gives the same digits in any engine, where
    printing a double does not; NULL becomes a control character.
    """
    types = _types(df)
    parts = []
    for c in cols:
        if isinstance(types[c], T.StringType):
            text = _q(c)
        else:
            text = F.floor(_q(c).cast("double") * F.lit(1e6)).cast("string")
        parts.append(F.coalesce(text, F.lit("\u0001")))
    return parts


def assign_dense_ids(df: DataFrame, id_col: str, order_cols: Sequence[str],
                     hash_cols: Sequence[str], bucket_digits: int = 3) -> DataFrame:
    """Add ``id_col`` holding distinct integers 1..n, the same on every run.

    A single global ``row_number`` would run in one task.  Instead each row
    gets a bucket from the MD5 of its ``hash_cols`` (see :func:`hash_parts`;
    16**bucket_digits buckets), rows are numbered inside their bucket by ``order_cols`` (NULL
    first), and each bucket's offset is the number of rows in smaller buckets.
    The offsets table has at most 16**bucket_digits rows, which bounds the
    broadcast.  The id of a row is therefore its position in the order
    (bucket, order_cols), a rule any SQL engine with MD5 can reproduce.  The
    rows must be distinct on ``order_cols``.
    """
    bucket = F.substring(F.md5(F.concat_ws("\u001f", *hash_parts(df, hash_cols))), 1,
                         bucket_digits)
    keyed = df.withColumn("_bucket", bucket)
    counts = keyed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0))
                            .alias("_offset"))
    order = [_q(c).asc_nulls_first() for c in order_cols]
    local = F.row_number().over(Window.partitionBy("_bucket").orderBy(*order))
    numbered = keyed.withColumn("_local", local).join(F.broadcast(offsets), "_bucket")
    ids = (F.col("_offset") + F.col("_local")).cast("int").alias(id_col)
    return numbered.select(ids, *[_q(c) for c in df.columns])


def number_within(df: DataFrame, out: str, group_cols: Sequence[str],
                  order_cols: Sequence[str], bucket_digits: int = 3) -> DataFrame:
    """Add ``out``: 1..n inside each group of ``group_cols``, computed in parallel.

    Rows are spread over hash buckets of ``order_cols``; each (group, bucket)
    is numbered on its own and shifted by the sizes of the group's smaller
    buckets, which come from a table of at most groups x 16**bucket_digits
    rows.  A group holding most of the table is therefore still numbered by
    many tasks.  ``order_cols`` must identify rows within a group.
    """
    parts = [F.coalesce(_q(c).cast("string"), F.lit("\u0001")) for c in order_cols]
    bucket = F.substring(F.md5(F.concat_ws("\u001f", *parts)), 1, bucket_digits)
    keyed = df.withColumn("_bucket", bucket)
    groups = [_q(c) for c in group_cols]
    counts = keyed.groupBy(*groups, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = (Window.partitionBy(*groups).orderBy("_bucket")
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select(*groups, "_bucket",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    order = [_q(c).asc_nulls_first() for c in order_cols]
    local = F.row_number().over(Window.partitionBy(*groups, "_bucket").orderBy(*order))
    renamed = offsets.select(*[_q(c).alias("_o_" + c) for c in group_cols],
                             F.col("_bucket").alias("_o_bucket"), "_offset")
    cond = F.col("_bucket") == F.col("_o_bucket")
    for c in group_cols:
        cond = cond & _q(c).eqNullSafe(F.col("_o_" + c))
    joined = keyed.withColumn("_local", local).join(renamed, cond)
    return joined.select(*[_q(c) for c in df.columns],
                         (F.col("_offset") + F.col("_local")).alias(out))


def lookup_ids(df: DataFrame, dim: DataFrame, on: Sequence[str], id_col: str,
               null_safe: bool = True) -> DataFrame:
    """Attach ``dim[id_col]`` to each row of ``df`` matching on ``on``.

    Text matches up to case and accents.  With ``null_safe`` a NULL matches a
    NULL; without it a NULL matches nothing, as in a plain SQL join.  When
    ``dim`` holds one row per key tuple the join neither drops nor repeats
    rows of ``df`` that have a match.
    """
    types = _types(df)
    right = dim.select(_q(id_col).alias("_id"),
                       *[_q(c).alias("_d_" + c) for c in on])
    conds = []
    for c in on:
        left_key = fold(_q(c), types[c])
        right_key = fold(F.col("_d_" + c), types[c])
        conds.append(left_key.eqNullSafe(right_key) if null_safe else left_key == right_key)
    cond = conds[0]
    for extra in conds[1:]:
        cond = cond & extra
    joined = df.join(right, cond, "inner")
    return joined.select(*[_q(c) for c in df.columns], F.col("_id").alias(id_col))


def key_violations(df: DataFrame, keys: Sequence[str], primary: bool) -> DataFrame:
    """Key tuples that break a primary or unique key, with their row counts.

    A primary key rejects repeats and NULLs: every tuple seen more than once,
    and every tuple holding a NULL, is reported.  A unique key exempts tuples
    holding a NULL and reports only repeats of complete tuples.  Text compares
    up to case and accents; the reported spelling is the smallest one.
    """
    types = _types(df)
    any_null = None
    for c in keys:
        any_null = _q(c).isNull() if any_null is None else (any_null | _q(c).isNull())
    grouped = df.groupBy(*[fold(_q(c), types[c]).alias("_k_" + c) for c in keys]).agg(
        *[F.min(_q(c)).alias(c) for c in keys],
        F.count(F.lit(1)).alias("rows"),
        F.max(any_null).alias("_has_null"))
    if primary:
        bad = grouped.where((F.col("rows") > 1) | F.col("_has_null"))
    else:
        bad = grouped.where((F.col("rows") > 1) & ~F.col("_has_null"))
    return bad.select(*[_q(c) for c in keys], "rows")


def foreign_key_violations(child: DataFrame, parent: DataFrame, child_col: str,
                           parent_col: str, report_cols: Sequence[str]) -> DataFrame:
    """Rows of ``child`` whose non-NULL ``child_col`` has no parent row."""
    parents = parent.select(_q(parent_col).alias("_parent"))
    present = child.where(_q(child_col).isNotNull())
    orphans = present.join(parents, present[child_col] == parents["_parent"], "left_anti")
    return orphans.select(*[_q(c) for c in report_cols])


def insert_ignore(target: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``incoming`` whose key is not in ``target``; NULL equals NULL, text up to case and accents."""
    types = _types(incoming)
    existing = target.select(*[_q(k).alias("_t_" + k) for k in keys])
    cond = F.lit(True)
    for k in keys:
        cond = cond & fold(_q(k), types[k]).eqNullSafe(fold(F.col("_t_" + k), types[k]))
    return incoming.join(existing, cond, "left_anti")
