"""Text quality scores from document statistics.

Random Fourier features approximate a Gaussian kernel over a few statistics of each
text.  Every partition sums its part of the ridge regression's normal equations, so
what meets on the driver has one fixed size.  Isotonic regression turns regression
values into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import words
from tessera.llm.shared import Scratch
from tessera.tasks import ship_by_value

FEATURES, WIDTH, RIDGE, BINS = 160, 3.0, 1e-3, 500
#: Byte classes: lower-case, capital, digit, space, line end, sentence mark, ! and ?, other ASCII mark, beyond ASCII.
_CLASS = np.full(256, 7, np.uint8)
for _number, _range in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789",
                                  b" \t\r\x0b\x0c", b"\n", b".,;:'\"()-", b"!?")):
    _CLASS[list(_range)] = _number
_CLASS[128:] = 8
N_STATISTICS = 16
ship_by_value(__name__)


def text_statistics(column: pa.Array) -> np.ndarray:
    """One row per text: shares of byte classes, word lengths, repetition and size; zeros for none."""
    data, offsets = words.text_bytes(column)
    text, starts, ends, prints = words.split_words(data, offsets)
    edges = np.searchsorted(text, np.arange(len(column) + 1))
    out = np.zeros((len(column), N_STATISTICS))
    for i, (a, b, lo, hi) in enumerate(zip(offsets, offsets[1:], edges, edges[1:])):
        if hi == lo:
            continue
        counts = np.bincount(_CLASS[data[a:b]], minlength=9)
        lengths, own = ends[lo:hi] - starts[lo:hi], prints[lo:hi]
        n = hi - lo
        mean = lengths.mean()
        out[i] = (*np.sqrt(counts / (b - a)), np.log(mean), np.log1p(lengths.std()), np.sqrt((own[1:] == own[:-1]).sum() / n),
                  len(np.unique(own)) / n, np.log(n), np.sqrt((lengths == 1).sum() / n), np.log1p(lengths.max()))
    return out


def _statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in words.slices(whole, "text"):
            values = text_statistics(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.FixedSizeListArray.from_arrays(pa.array(values.ravel()), N_STATISTICS).cast(pa.list_(pa.float64()))],
                ["id", "x"])


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), N_STATISTICS)


class KernelRidge:
    """Fitted scores: scaled statistics, random features, weights and calibration."""

    def __init__(self, mean: np.ndarray, scale: np.ndarray, features: int = FEATURES, width: float = WIDTH, seed: int = 11):
        rng = np.random.RandomState(seed)
        self.mean, self.scale = mean, scale
        self.turn = rng.normal(size=(len(mean), features)) / width
        self.shift = rng.uniform(0, 2 * np.pi, features)
        self.weights = np.zeros(features + 1)
        self.knots = (np.array([0.0, 1.0]), np.array([0.0, 1.0]))

    def project(self, x: np.ndarray) -> np.ndarray:
        x = np.clip((x - self.mean) / self.scale, -8, 8)
        return np.hstack([np.cos(x @ self.turn + self.shift), np.ones((len(x), 1))])

    def raw(self, x: np.ndarray) -> np.ndarray:
        return self.project(x) @ self.weights

    def score(self, x: np.ndarray) -> np.ndarray:
        return np.clip(np.interp(self.raw(x), *self.knots), 0.0, 1.0)


def isotonic(positions: np.ndarray, good: np.ndarray, total: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Knots of the rising step fit of ``good / total``, joined by straight lines."""
    blocks: list[list[float]] = []
    for x, g, t in zip(positions, good, total):
        blocks.append([x * t, g, t])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][2] >= blocks[-1][1] * blocks[-2][2]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    x, g, t = np.array(blocks).T
    return x / t, g / t


def fit(statistics: DataFrame) -> KernelRidge:
    """Fit on rows (x, y, n): statistics, label from 0 to 1 and weight; all rows are used."""
    width = range(N_STATISTICS)
    sums = statistics.agg(*[F.avg(F.get("x", F.lit(i))).alias(f"m{i}") for i in width],
                          *[F.stddev_pop(F.get("x", F.lit(i))).alias(f"s{i}") for i in width]).first()
    pick = lambda k, other: np.array([other if sums[f"{k}{i}"] is None else sums[f"{k}{i}"] for i in width])
    model = KernelRidge(pick("m", 0.0), np.maximum(pick("s", 1.0), 1e-3))
    size = len(model.weights)

    def equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size + 1))
        for batch in batches:
            z, y = model.project(_matrix(batch.column("x"))), batch.column("y").to_numpy()
            total += z.T @ np.hstack([z, y[:, None]])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size), pa.int32()), pa.array(total.ravel())], ["cell", "value"])

    cells = statistics.mapInArrow(equations, "cell int, value double").groupBy("cell").agg(F.sum("value").alias("value")).toPandas()
    system = np.zeros(size * (size + 1))
    system[cells["cell"]] = cells["value"]
    system = system.reshape(size, size + 1)
    rows = max(system[-1, -2], 1.0)
    model.weights = np.linalg.solve(system[:, :-1] + RIDGE * rows * np.eye(size), system[:, -1])

    def binned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = np.clip(model.raw(_matrix(batch.column("x"))), -1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(((raw + 1) * BINS / 3).astype(np.int32)), batch.column("y")], ["bin", "y"])

    curve = statistics.mapInArrow(binned, "bin int, y double").groupBy("bin").agg(
        F.sum("y").alias("good"), F.count("*").alias("n")).orderBy("bin").toPandas()
    if len(curve):
        model.knots = isotonic((curve["bin"].to_numpy() + 0.5) * 3 / BINS - 1, curve["good"].to_numpy(), curve["n"].to_numpy())
    return model


def fit_on_documents(found: DataFrame, labels: DataFrame, learn_from: Column, id_column: str,
                     label_column: str, scratch: Scratch) -> KernelRidge:
    """Fit on the statistics of labelled documents; contradicting labels are averaged."""
    marks = (labels.where(F.col(label_column).isin(0, 1) & learn_from).groupBy(F.col(id_column).alias("id"))
             .agg(F.avg(label_column).cast("double").alias("y")))
    return fit(scratch.store(found.join(marks, "id").select("x", "y")))


def _with_statistics(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    kind = documents.schema[id_column].dataType.simpleString()
    return (documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
            .mapInArrow(_statistics, f"id {kind}, x array<double>"))


def score_documents(documents: DataFrame, labels: DataFrame, learn_from: Column, id_column: str = "doc_id",
                    text_column: str = "text", label_column: str = "quality") -> DataFrame:
    """Per row: its id, ``score`` from 0 to 1 and ``predicted``, 1 from a score of 0.5.

    Learns from every row that has a 0 or 1 label and meets ``learn_from``, a
    condition on the id.  Labels that contradict each other for one id are
    averaged.  The score depends on the text alone: NULL, empty and blank texts
    share one score, repeated rows and rows without an id are scored like others.
    Without any label every score is 0.5 or less.
    """
    scratch = Scratch(documents.sparkSession)
    found = scratch.store(_with_statistics(documents, id_column, text_column))
    model = fit_on_documents(found, labels, learn_from, id_column, label_column, scratch)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = model.score(_matrix(batch.column("x")))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(score), pa.array((score >= 0.5).astype(np.int32))],
                                             ["id", "score", "predicted"])

    kind = documents.schema[id_column].dataType.simpleString()
    return found.mapInArrow(scored, f"id {kind}, score double, predicted int").withColumnRenamed("id", id_column)


def keep_good_documents(documents: DataFrame, labelled: DataFrame, labels: DataFrame, floor: float = 0.5,
                        id_column: str = "doc_id", text_column: str = "text", label_column: str = "quality") -> DataFrame:
    """Rows of ``documents`` that score ``floor`` or more, learned from all labels.

    ``labelled`` holds the texts the labels belong to.  It is a table of its own, since
    ``documents`` may have lost most of the bad ones already, and good ones alone teach
    nothing.  Texts are scored where they are read, so no text is shuffled.
    """
    scratch = Scratch(documents.sparkSession)
    model = fit_on_documents(_with_statistics(labelled, id_column, text_column), labels, F.lit(True), id_column, label_column, scratch)
    place = documents.columns.index(text_column)

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in words.slices(whole, text_column):
                yield batch.filter(pa.array(model.score(text_statistics(batch.column(place))) >= floor))

    return documents.mapInArrow(kept, documents.schema)


def fold(column: str, folds: int) -> Column:
    """A stable fold number from the id's text."""
    return F.crc32(F.col(column).cast("string")) % folds


def run_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from two thirds of the labelled ones."""
    read = lambda name: spark.read.parquet(f"{folder}/{name}.parquet")
    scores = score_documents(read("documents"), read("labels"), fold("doc_id", 3) != 1)
    held_out = F.coalesce(fold("doc_id", 3) == 1, F.lit(False))
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")
