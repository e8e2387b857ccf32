"""Ranks within groups and top-k per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_within(df: DataFrame, partition_by: Sequence[Column | str],
                order_by: Sequence[Column], out: str) -> DataFrame:
    """SQL ``RANK()``: ties share a rank and the next rank skips."""
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn(out, F.rank().over(w))


def top_k_per_group(df: DataFrame, partition_by: Sequence[Column | str],
                    order_by: Sequence[Column], out: str, k: int = 3) -> DataFrame:
    """Rows ranked at most ``k`` in their group; ties may give more than k rows.

    The rank filter lets Spark insert a per-group limit before the window's
    shuffle, so each map task forwards at most the top rows of each group.
    """
    ranked = rank_within(df, partition_by, order_by, out)
    return ranked.where(F.col(out) <= k)


def sort_rows(df: DataFrame, keys: Sequence[tuple[str, str]]) -> DataFrame:
    """Sort by ``(column, 'asc' | 'desc')`` pairs, NULL first ascending and last descending."""
    order = [F.col(c).asc_nulls_first() if d == "asc" else F.col(c).desc_nulls_last()
             for c, d in keys]
    return df.orderBy(*order)
