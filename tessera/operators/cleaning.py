"""Cleaning operators: headers, projections, casts, dates, checks, filters."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.casts import identifier_text, strict_long
from tessera.functions.dates import PERMIT_DATE_FORMATS, in_years, parse_timestamp
from tessera.functions.names import normalize_header
from tessera.functions.text import equals_ci


def _q(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def normalize_columns(df: DataFrame) -> DataFrame:
    """Apply :func:`normalize_header` to every column; collisions are an error."""
    names = [normalize_header(c) for c in df.columns]
    seen: dict[str, str] = {}
    for old, new in zip(df.columns, names):
        if new in seen:
            raise ValueError(f"headers {seen[new]!r} and {old!r} both normalize to {new!r}")
        seen[new] = old
    return df.toDF(*names)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename present columns; names that are absent are ignored."""
    present = {old: new for old, new in mapping.items() if old in df.columns}
    return df.withColumnsRenamed(present) if present else df


def drop_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Drop columns that must exist; an absent name is an error."""
    cols = list(cols)
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise KeyError(f"cannot drop absent columns {missing}")
    return df.drop(*cols)


def select_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Ordered projection."""
    return df.select(*[_q(c) for c in cols])


def cast_nullable_int(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Cast to ``bigint`` keeping NULL; NaN is NULL and fractions fail."""
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    return df.withColumns({c: strict_long(_q(c), types[c], c) for c in cols})


def cast_identifier(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Turn code columns into text of their integer digits."""
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    return df.withColumns({c: identifier_text(_q(c), types[c]) for c in dict.fromkeys(cols)})


def parse_dates(df: DataFrame, cols: Iterable[str],
                formats: Sequence[str] = PERMIT_DATE_FORMATS) -> DataFrame:
    """Parse text columns to ``timestamp_ntz``; unparsable text becomes NULL."""
    return df.withColumns({c: parse_timestamp(_q(c), formats) for c in cols})


def flag_mismatch(df: DataFrame, total: str, plus: str, minus: str, out: str) -> DataFrame:
    """``out`` is false only when all three are present and total = plus - minus.

    A missing operand counts as a mismatch, so the flag is never NULL.
    """
    check = _q(total) != (_q(plus) - _q(minus))
    return df.withColumn(out, F.coalesce(check, F.lit(True)))


def filter_years(df: DataFrame, col: str, start: int | None = None,
                 end: int | None = None) -> DataFrame:
    """Keep rows whose timestamp falls in the inclusive year range."""
    return df.where(in_years(_q(col), start, end))


def filter_like(df: DataFrame, col: str, value: str) -> DataFrame:
    """Keep rows equal to ``value`` up to case and accents."""
    return df.where(equals_ci(_q(col), value))


def dedupe_keep_last(df: DataFrame, keys: Sequence[str],
                     order_by: str | Sequence[str]) -> DataFrame:
    """One row per key: the one with the greatest ``order_by`` value(s).

    NULL keys form one group.  This is an aggregation, not a window: each map
    task first keeps its own latest row per key, so even a key holding a large
    share of all rows is reduced before the shuffle and no task receives all of
    a key's rows.  Rows tied on ``order_by`` must be identical (exact copies);
    any of them is kept.
    """
    order = [order_by] if isinstance(order_by, str) else list(order_by)
    order_key = _q(order[0]) if len(order) == 1 else F.struct(*[_q(c) for c in order])
    others = [c for c in df.columns if c not in keys]
    packed = F.struct(*[_q(c) for c in others]).alias("_row")
    latest = (df.groupBy(*[_q(k) for k in keys])
                .agg(F.max_by(packed, order_key).alias("_row")))
    return latest.select(*[_q(c) if c in keys else F.col("_row")[c].alias(c)
                           for c in df.columns])
