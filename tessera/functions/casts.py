"""Strict numeric casts and identifier text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def nan_to_null(col: Column | str) -> Column:
    """NaN becomes NULL; other values pass unchanged."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~F.isnan(c), c)


def strict_long(col: Column | str, dtype: T.DataType, name: str = "value") -> Column:
    """Cast to ``bigint``; NaN becomes NULL and a fractional value is an error.

    Spark's own cast silently truncates 2.5 to 2.  A nullable integer column
    must hold whole numbers, so a fraction fails the job instead.
    """
    c = F.col(col) if isinstance(col, str) else col
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        c = nan_to_null(c)
        return F.when(c.isNull(), F.lit(None).cast("bigint")).when(
            c == F.floor(c), c.cast("bigint")).otherwise(
            F.raise_error(F.concat(F.lit(f"{name}: not a whole number: "),
                                   c.cast("string"))).cast("bigint"))
    if isinstance(dtype, T.DecimalType):
        return F.when(c == F.floor(c), c.cast("bigint")).otherwise(
            F.raise_error(F.concat(F.lit(f"{name}: not a whole number: "),
                                   c.cast("string"))).cast("bigint"))
    return c.cast("bigint")


def identifier_text(col: Column | str, dtype: T.DataType) -> Column:
    """Identifier codes as text: numbers give their integer digits only.

    A double census code such as 530330001001000.0 becomes
    ``'530330001001000'`` (no decimal point, no exponent); text passes
    through untouched so leading zeros survive.
    """
    c = F.col(col) if isinstance(col, str) else col
    if isinstance(dtype, T.StringType):
        return c
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        c = nan_to_null(c)
        return c.cast("decimal(38,0)").cast("string")
    if isinstance(dtype, T.DecimalType):
        return c.cast("decimal(38,0)").cast("string")
    return c.cast("string")
