"""Grouped totals and sizes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import fold


def group_totals(df: DataFrame, keys: Sequence[str], sums: Sequence[str] = (),
                 counts: Sequence[str] = (), insensitive: bool = True) -> DataFrame:
    """SUM and COUNT(col) per group; NULL is a group and an all-NULL sum is NULL.

    With ``insensitive`` text keys group up to case and accents and show their
    smallest spelling.  Partial sums are combined before the shuffle.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    group = [fold(F.col(k), types[k]).alias("_g_" + k) if insensitive else F.col(k)
             for k in keys]
    labels = [F.min(k).alias(k) for k in keys] if insensitive else []
    aggs = [F.sum(c).alias(f"sum_{c}") for c in sums] + [F.count(c).alias(f"count_{c}")
                                                          for c in counts]
    out = df.groupBy(*group).agg(*labels, *aggs)
    return out.select(*keys, *[a for a in out.columns if a.startswith(("sum_", "count_"))])


def group_size(df: DataFrame, keys: Sequence[str], out: str) -> DataFrame:
    """Rows per group; rows with a missing key are left out; sorted by key."""
    kept = df.dropna(subset=list(keys))
    return kept.groupBy(*keys).agg(F.count(F.lit(1)).alias(out)).orderBy(*keys)


def having(grouped: DataFrame, predicate: Column) -> DataFrame:
    """Filter groups after aggregation."""
    return grouped.where(predicate)


def with_month_period(df: DataFrame, col: str, out: str) -> DataFrame:
    """``yyyy-MM`` month of a timestamp; NULL stays NULL."""
    return df.withColumn(out, F.date_format(F.col(col), "yyyy-MM"))


def with_year(df: DataFrame, col: str, out: str) -> DataFrame:
    """Calendar year of a timestamp; NULL stays NULL."""
    return df.withColumn(out, F.year(F.col(col)))


def pearson(x: Column, y: Column) -> Column:
    """Correlation of two columns over the rows that have both; NULL where either does not vary."""
    both = x.isNotNull() & y.isNotNull()
    x, y = F.when(both, x), F.when(both, y)
    varied = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    # corr() would fail on deviations of 0, and rounding may pass the bounds by a hair.
    found = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(varied, F.least(F.greatest(found, F.lit(-1.0)), F.lit(1.0)))
