"""Pearson correlation over pairwise-complete rows.

Each task reduces its rows to the centred moments of every column pair with NumPy,
so a task emits p*p small rows whatever its size.  Moments of different batches and
tasks are merged by shifting each to the common mean, which keeps full precision
however far from zero, or from the other rows, the values lie.  The table is
scanned once.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tessera.tasks import ship_by_value

ship_by_value(__name__)

# Per ordered pair (i, j), over the rows where both are present: row count; mean,
# sum of squared deviations, smallest and largest value of column i; sum of the
# products of both columns' deviations.  Column j's own figures are those of (j, i).
MOMENTS = ("n", "mean", "square", "low", "high", "product")
PAIR_MOMENTS = ("n", "mean_a", "mean_b", "square_a", "square_b", "low_a", "low_b",
                "high_a", "high_b", "product")
MOMENT_SCHEMA = "i int, j int, " + ", ".join(f"{m} double" for m in PAIR_MOMENTS)


def _complete_moments(x: np.ndarray) -> dict[str, np.ndarray]:
    """Moments of rows without missing values, where all pairs share their rows."""
    n, p = x.shape
    mean = x.mean(axis=0)
    products = (x - mean).T @ (x - mean)
    by_column = {"mean": mean, "square": np.diag(products), "low": x.min(axis=0), "high": x.max(axis=0)}
    return {"n": np.full((p, p), float(n)), "product": products,
            **{m: np.repeat(v[:, None], p, axis=1) for m, v in by_column.items()}}


def _partial_moments(x: np.ndarray) -> dict[str, np.ndarray]:
    """Moments of rows with missing values, each pair centred over its own rows."""
    p = x.shape[1]
    out = {m: np.zeros((p, p)) for m in MOMENTS}
    for i in range(p):
        rows = x[~np.isnan(x[:, i])]
        both = ~np.isnan(rows)
        own = np.where(both, rows[:, i:i + 1], 0.0)
        other = np.where(both, rows, 0.0)
        n = both.sum(axis=0)
        d_own = np.where(both, own - own.sum(axis=0) / np.maximum(n, 1), 0.0)
        d_other = np.where(both, other - other.sum(axis=0) / np.maximum(n, 1), 0.0)
        out["n"][i] = n
        out["mean"][i] = own.sum(axis=0) / np.maximum(n, 1)
        out["square"][i] = (d_own * d_own).sum(axis=0)
        out["product"][i] = (d_own * d_other).sum(axis=0)
        out["low"][i] = np.where(both, own, np.inf).min(axis=0, initial=np.inf)
        out["high"][i] = np.where(both, own, -np.inf).max(axis=0, initial=-np.inf)
    return out


def _merge(a: dict[str, np.ndarray], b: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Moments of the rows of ``a`` and ``b`` together."""
    n = a["n"] + b["n"]
    share = b["n"] / np.maximum(n, 1)
    step = b["mean"] - a["mean"]
    weight = a["n"] * share
    return {"n": n, "mean": a["mean"] + step * share,
            "square": a["square"] + b["square"] + step * step * weight,
            "product": a["product"] + b["product"] + step * step.T * weight,
            "low": np.minimum(a["low"], b["low"]), "high": np.maximum(a["high"], b["high"])}


def _task_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per ordered column pair with the moments of all rows of a task."""
    total = None
    for batch in batches:
        # NULL becomes NaN, which marks a missing value.
        x = np.column_stack([c.to_numpy(zero_copy_only=False).astype(np.float64) for c in batch.columns])
        complete = ~np.isnan(x).any(axis=1)
        for rows, reduce in ((x[complete], _complete_moments), (x[~complete], _partial_moments)):
            if len(rows):
                total = reduce(rows) if total is None else _merge(total, reduce(rows))
    if total is None:
        return
    p = len(total["n"])
    i, j = (v.ravel().astype(np.int32) for v in np.indices((p, p)))
    pairs = {"n": total["n"], "product": total["product"]}
    for m in ("mean", "square", "low", "high"):
        pairs[f"{m}_a"], pairs[f"{m}_b"] = total[m], total[m].T
    yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), *(pa.array(pairs[m].ravel()) for m in PAIR_MOMENTS)],
                                     names=["i", "j", *PAIR_MOMENTS])


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(col_a, col_b, r)`` for every ordered pair, a column with itself included.

    r uses the rows where both values are present (NaN counts as missing); it is
    NULL when fewer than two such rows exist, when either column is constant over
    them, or when an infinite value leaves it undefined.
    """
    cols = list(cols)
    spots = range(len(cols))
    names = df.sparkSession.createDataFrame(pa.table({
        "i": pa.array([i for i in spots for _ in spots], pa.int32()), "j": pa.array([j for _ in spots for j in spots], pa.int32()),
        "col_a": pa.array([a for a in cols for _ in cols], pa.string()), "col_b": pa.array([b for _ in cols for b in cols], pa.string())}))
    partial = df.select(*[F.col(c).cast("double").alias(c) for c in cols]).mapInArrow(_task_moments, MOMENT_SCHEMA)
    present = partial.where("n > 0")
    pair = Window.partitionBy("i", "j")
    for side in ("a", "b"):
        present = present.withColumn(f"shift_{side}", F.col(f"mean_{side}") - (
            F.sum(F.col("n") * F.col(f"mean_{side}")).over(pair) / F.sum("n").over(pair)))
    n, shift_a, shift_b = F.col("n"), F.col("shift_a"), F.col("shift_b")
    sums = present.groupBy("i", "j").agg(
        F.sum("n").alias("n"),
        F.sum(F.col("square_a") + n * shift_a * shift_a).alias("square_a"),
        F.sum(F.col("square_b") + n * shift_b * shift_b).alias("square_b"),
        F.sum(F.col("product") + n * shift_a * shift_b).alias("product"),
        ((F.min("low_a") < F.max("high_a")) & (F.min("low_b") < F.max("high_b"))).alias("varies"))
    r = F.col("product") / (F.sqrt("square_a") * F.sqrt("square_b"))
    bounded = F.when(F.col("i") == F.col("j"), 1.0).otherwise(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))
    defined = F.col("varies") & (F.col("square_a") > 0) & (F.col("square_b") > 0) & ~F.isnan(r)
    return names.join(sums, ["i", "j"], "left").select("col_a", "col_b", F.when(defined, bounded).alias("r"))


def rank_correlations(matrix: DataFrame, target: str, absolute: bool = False,
                      include_target: bool = True) -> DataFrame:
    """Columns ranked by their correlation with ``target``.

    Signed order by default (strong negatives last); ``absolute`` ranks by
    strength.  NULL r ranks last, ties break by name.  The ranked table has one
    row per column, so the unpartitioned window over it is small.
    """
    rows = matrix.where(F.col("col_b") == F.lit(target)).select(
        F.col("col_a").alias("feature"), "r")
    if not include_target:
        rows = rows.where(F.col("feature") != F.lit(target))
    key = F.abs(F.col("r")) if absolute else F.col("r")
    w = Window.orderBy(key.desc_nulls_last(), F.col("feature").asc())
    return rows.withColumn("position", F.row_number().over(w).cast("int"))


def top_correlated_matrix(matrix: DataFrame, ranked: DataFrame, n: int = 15) -> DataFrame:
    """The matrix restricted to the first ``n`` ranked names, with positions."""
    top = ranked.where(F.col("position") <= n).select("feature", "position")
    a = F.broadcast(top.select(F.col("feature").alias("col_a"), F.col("position").alias("pos_a")))
    b = F.broadcast(top.select(F.col("feature").alias("col_b"), F.col("position").alias("pos_b")))
    return matrix.join(a, "col_a").join(b, "col_b").select("col_a", "col_b", "pos_a", "pos_b", "r")
