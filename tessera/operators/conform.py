"""Conforming staged values to declared warehouse column types."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.profiling import null_counts


# Bits of the whole-number types.
INTEGER_BITS = {"tinyint": 8, "smallint": 16, "int": 32, "integer": 32, "bigint": 64}


def _range(declared: str) -> tuple[int, str, str] | None:
    """Scale, smallest and largest value of a whole-number or decimal type."""
    if declared in INTEGER_BITS:
        half = 2 ** (INTEGER_BITS[declared] - 1)
        return 0, str(-half), str(half - 1)
    if declared.startswith("decimal("):
        precision, scale = (int(v) for v in declared[len("decimal("):-1].split(","))
        largest = "9" * (precision - scale) + "." + "9" * scale
        return scale, f"-{largest}", largest
    return None


def _number(c: Column, declared: str, scale: int, low: str, high: str, lenient: bool) -> Column:
    """``c`` rounded half away from zero to ``scale``; lenient mode then moves it into the range."""
    wide = f"decimal(38,{scale})"
    if not lenient:
        return c.cast(wide).cast(declared)
    value, size = c.try_cast(wide), c.try_cast("double")
    low, high = F.lit(low).cast(wide), F.lit(high).cast(wide)
    # Numbers of more than 38 digits only have a sign; NaN has no place in the range.
    beyond = F.when(F.isnan(size), None).when(size > 0, high).when(size < 0, low)
    return F.coalesce(F.when(value.isNotNull(), F.least(F.greatest(value, low), high)), beyond).cast(declared)


def conform_types(df: DataFrame, spec: Mapping[str, str], lenient: bool = False) -> DataFrame:
    """Cast columns to declared types such as ``varchar(100)``, ``decimal(5,2)``.

    Numbers, and text that holds one, are rounded half away from zero to the type's
    scale.  Strict mode fails on text longer than its declared length and on numbers
    that do not fit (ANSI casts).  Lenient mode cuts text to the length and
    moves numbers outside the type's range to its nearest end, as a permissive
    load would; what cannot be read as the type at all, and NaN, becomes NULL.
    """
    out = {}
    for col, declared in spec.items():
        t = declared.strip().lower()
        c = F.col(col)
        if t.startswith(("varchar(", "char(")):
            n = int(t[t.index("(") + 1:t.index(")")])
            if lenient:
                out[col] = F.substring(c.cast("string"), 1, n)
            else:
                out[col] = F.when(F.char_length(c) <= n, c.cast("string")).when(c.isNull(), None) \
                    .otherwise(F.raise_error(F.concat(F.lit(f"{col} longer than {n}: "), c)))
        elif _range(t):
            out[col] = _number(c, t, *_range(t), lenient)
        else:
            out[col] = c.try_cast(t) if lenient else c.cast(t)
    return df.withColumns(out)


def drop_sparse_columns(df: DataFrame, max_missing: int = 1000) -> DataFrame:
    """Drop the columns with more than ``max_missing`` missing values.

    One aggregation counts the missing values of every column; only that
    one-row result reaches the driver.
    """
    counts = {r.column_name: r.missing for r in null_counts(df).collect()}
    return df.drop(*[c for c, n in counts.items() if n > max_missing])
