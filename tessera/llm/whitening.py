"""Whitening of embeddings by Golub-Kahan-Lanczos bidiagonalisation.

The centred rows X are never decomposed as a whole.  Each pass over the table turns a
few directions V into XV and at once back into XᵀXV, so that only these small products
leave the tasks.  Both sides are kept orthogonal to all earlier directions.  What is
left between them is a small (block) bidiagonal matrix, whose singular vectors and
values give the components and the deviations along them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.shared import Scratch
from tessera.tasks import ship_by_value

BLOCK, CLOSE = 8, 1e-14
ship_by_value(__name__)


def _rows(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.float64)


def summed(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``part(rows)``, a small array, over all blocks of rows of the column ``v``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                found = part(_rows(batch.column("v")))
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size), pa.int32()), pa.array(total.ravel())], ["cell", "value"])

    cells = vectors.select("v").mapInArrow(run, "cell int, value double").groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    out = np.zeros(cells.num_rows)
    out[cells.column("cell").to_numpy()] = cells.column("value").to_numpy()
    return out


def bidiagonalise(product: Callable[[np.ndarray], np.ndarray], size: int, wanted: int, block: int = BLOCK) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` leading right singular vectors and singular values of a matrix X of ``size`` columns.

    ``product(P)`` returns XᵀXP above (XP)ᵀXP.  Stops once the wanted vectors are exact
    to rounding, or all ``size`` directions are used.
    """
    rng = np.random.RandomState(1)
    right, sent, left = np.zeros((size, 0)), np.zeros((size, 0)), np.zeros((size, 0))
    rest = np.zeros((size, 0))
    while True:
        # The next directions, orthogonal to all before; random ones where those run out.
        fresh = np.zeros((size, 0))
        for column in [*rest.T, *rng.normal(size=(size, size)).T]:
            if fresh.shape[1] == min(block, size - right.shape[1]):
                break
            length = np.linalg.norm(column)
            for _ in range(3):
                column = column - right @ (right.T @ column) - fresh @ (fresh.T @ column)
            if length and np.linalg.norm(column) > 1e-8 * length:
                fresh = np.column_stack([fresh, column / np.linalg.norm(column)])
        right = np.hstack([right, fresh])
        # ``left`` holds the columns C with X C orthonormal, and ``sent`` Xᵀ(X C).
        aim = fresh
        for _ in range(2):
            aim = aim - left @ (sent.T @ aim)
        found = product(aim)
        values, turn = np.linalg.eigh(found[size:])
        largest = max(values.max(), (sent**2).sum(axis=0).max(initial=0.0))
        used = values > 1e-15 * largest
        scale = turn[:, used] / np.sqrt(values[used])
        left, new = np.hstack([left, aim @ scale]), found[:size] @ scale
        sent = np.hstack([sent, new])
        between, spread, across = np.linalg.svd(sent.T @ right, full_matrices=False)
        rest = new
        for _ in range(2):
            rest = rest - right @ (right.T @ rest)
        lost = np.linalg.norm(rest @ between[-rest.shape[1]:, :wanted], axis=0) if rest.shape[1] else np.zeros(1)
        if right.shape[1] == size or len(spread) >= wanted and lost.max(initial=0.0) <= CLOSE * spread[0]:
            lacking = min(wanted, size) - len(spread)
            axes = right @ across[:wanted].T
            if lacking > 0:
                # Directions in which all rows are equal.
                axes = np.hstack([axes, np.linalg.svd(across)[2][len(spread):len(spread) + lacking].dot(right.T).T])
                spread = np.append(spread, np.zeros(lacking))
            return axes, spread[:wanted]


@dataclass
class Whitening:
    """What was fitted: row count, sums, unit axes (columns), deviations, shares of the variance, and the error."""

    n: int
    sums: np.ndarray
    axes: np.ndarray
    deviations: np.ndarray
    explained: np.ndarray
    identity_error: float

    def apply(self, vectors: DataFrame, vector_column: str, out: str = "whitened") -> DataFrame:
        """Add ``out``: each row's whitened values by component, NULL along axes without any variance."""
        place, mean = vectors.columns.index(vector_column), self.sums / self.n
        flat = self.deviations == 0
        turn = self.axes / np.where(flat, 1.0, self.deviations)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                values = (_rows(batch.column(place)) - mean) @ turn if batch.num_rows else np.zeros((0, len(flat)))
                inner = pa.array(values.ravel(), mask=np.tile(flat, len(values)))
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1, dtype=np.int32) * len(flat)), inner)
                yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, out])

        return vectors.mapInArrow(run, T.StructType([*vectors.schema.fields, T.StructField(out, T.ArrayType(T.DoubleType()))]))


def fit_whitening(vectors: DataFrame, vector_column: str = "embedding", components: int = 8) -> Whitening:
    """Fit on all rows, which must hold vectors of one length without missing or non-finite entries."""
    rows = vectors.select(F.col(vector_column).cast("array<double>").alias("v"))
    found = summed(rows, lambda x: np.append(x.sum(axis=0), len(x)))
    n, sums = int(found[-1]), found[:-1]
    mean, size = sums / n, len(sums)
    trace = float(summed(rows, lambda x: np.array([((x - mean) ** 2).sum()]))[0])

    def product(aim: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            x = x - mean
            ahead = x @ aim
            return np.vstack([x.T @ ahead, ahead.T @ ahead])
        return summed(rows, part).reshape(size + aim.shape[1], -1)

    if trace == 0:
        return Whitening(n, sums, np.eye(size)[:, :components], np.zeros(min(size, components)), np.zeros(min(size, components)), 0.0)
    axes, spread = bidiagonalise(product, size, components)
    spread[spread < 1e-7 * spread[0]] = 0
    used = spread > 0
    whitened = product(axes[:, used] / spread[used])[size:]
    return Whitening(n, sums, axes, spread / np.sqrt(n), spread**2 / trace, float(np.abs(whitened - np.eye(used.sum())).max()))


def usable_vectors(vectors: DataFrame, vector_column: str = "embedding") -> DataFrame:
    """Rows whose vector is complete, finite and of the most frequent length (the longer one on a tie)."""
    v = F.col(vector_column).cast("array<double>")
    whole = vectors.where(v.isNotNull() & F.forall(v, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))))
    sizes = whole.groupBy(F.size(vector_column).alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    return whole.where(F.size(vector_column) == (sizes["d"] if sizes else 0))


def whiten(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", components: int = 8,
           extra: Callable[[Whitening], dict[str, Column]] | None = None) -> DataFrame:
    """Per row and component: its id, ``component, whitened, explained, identity_error``.

    Components are numbered from 1 by falling variance; there are at most as many as
    dimensions.  ``whitened`` is the centred vector's place along the component divided
    by the deviation there, ``explained`` the component's share of all variance, and
    ``identity_error`` how far the covariance of the whitened rows is from the identity.
    ``extra`` may add columns computed from the row and the fitted :class:`Whitening`.

    Rows with a NULL vector, or one with NULL or non-finite entries or of a rarer length,
    are left out.  Repeated rows count each time.  Along components without variance,
    as in a table of equal rows, ``whitened`` is NULL.  Without rows the result is empty.
    """
    scratch = Scratch(vectors.sparkSession)
    kept = scratch.store(usable_vectors(vectors.select(F.col(id_column).alias("id"), F.col(vector_column).alias("v")), "v"))
    shape = kept.select(F.max(F.size("v"))).first()[0]
    if shape:
        model = fit_whitening(kept, "v", components)
    else:
        kept, model = kept.where("false"), Whitening(1, np.zeros(1), np.zeros((1, 1)), np.ones(1), np.ones(1), 0.0)
    more = extra(model) if extra else {}
    placed = model.apply(kept, "v").select("id", *[c.alias(name) for name, c in more.items()], F.posexplode("whitened").alias("place", "whitened"))
    shares = F.array(*[F.lit(float(x)) for x in model.explained])
    return placed.select(F.col("id").alias(id_column), (F.col("place") + 1).alias("component"), *more, "whitened",
                         F.get(shares, F.col("place")).alias("explained"), F.lit(model.identity_error).alias("identity_error"))


def squared_deviation(model: Whitening) -> dict[str, Column]:
    """``n``, and the exact sum of (n * x - S) squared over the dimensions of a whole-number vector; NULL beyond 64 bits."""
    sums = F.array(*[F.lit(int(s)) for s in model.sums])
    gap = F.transform(F.zip_with(F.col("v"), sums, lambda x, s: F.try_subtract(F.try_multiply(F.lit(model.n), x), s)), lambda g: F.try_multiply(g, g))
    return {"n": F.lit(model.n).cast("long"), "deviation": F.aggregate(gap, F.lit(0).cast("long"), F.try_add)}


def run_embedding_whitening(spark: SparkSession, folder: str) -> DataFrame:
    """Whitened places of all embeddings along the eight main components, in whole steps of 1/1024."""
    vectors = usable_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * 1024) + 100000)
    return whiten(vectors.select("vec_id", steps.alias("steps")), vector_column="steps", extra=squared_deviation)
