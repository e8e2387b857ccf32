"""Case- and accent-insensitive text comparison.

Warehouse keys compare text the way a case- and accent-insensitive database
collation does: ``C`` equals ``c`` and ``á`` equals ``a``, but a trailing
space makes a different value.  Values are stored as plain strings; the
collation is applied only inside grouping and join keys, and each group is
labelled with its smallest spelling in binary order so the label is stable.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

INSENSITIVE = "UNICODE_CI_AI"


def fold(col: Column | str, dtype: T.DataType | None = None) -> Column:
    """Comparison key: text under the insensitive collation, others as is."""
    c = F.col(col) if isinstance(col, str) else col
    if dtype is None or isinstance(dtype, T.StringType):
        return F.collate(c, INSENSITIVE)
    return c


def equals_ci(col: Column | str, value: str) -> Column:
    """Whole-value equality up to case and accents (no wildcards)."""
    return fold(col) == F.lit(value)
