"""Wide-to-long reshaping."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def melt(df: DataFrame, ids: Sequence[str], var_name: str, value_name: str,
         value_type: str | None = None) -> DataFrame:
    """Every non-id column becomes one row per input row; NULL cells are kept.

    The value columns must share one type, so they are cast to ``value_type``
    (or the widest numeric type Spark finds) first.  The unpivot is a narrow,
    per-row expansion: no shuffle.
    """
    values = [c for c in df.columns if c not in ids]
    if value_type:
        df = df.select(*[F.col(f"`{c}`") for c in ids],
                       *[F.col(f"`{c}`").cast(value_type).alias(c) for c in values])
    return df.unpivot([F.col(f"`{c}`") for c in ids], [F.col(f"`{c}`") for c in values],
                      var_name, value_name)
