"""Toxicity scores: sparse logistic regression over hashed word n-grams and skip-grams.

Follow-the-regularised-leader keeps two numbers per hashed feature, from which come a
learning rate of its own for every coordinate and an L1 penalty that leaves most
weights at exactly 0.  Labelled texts are dealt into shards of one size.  In each round
every shard goes on from the shared state, and the shards' changes are averaged, so a
task's work stays the same however many labels there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import words
from tessera.llm.quality_classifier import fold
from tessera.llm.shared import Scratch
from tessera.tasks import ship_by_value

BITS = 20
RATE, SMOOTH, L1, L2 = 3.0, 1.0, 3.0, 1.0
ROUNDS, SHARD_ROWS, MOST_LABELS = 3, 10_000, 500_000
#: Bytes of text whose features are held at once.
SLICE = 1 << 21
#: Pairs of neighbouring words, and of words with one other between them.
GAPS = (1, 2)
#: ASCII marks separate words as blanks do.
_WORDS = np.array([i if i > 127 or chr(i).isalnum() else 32 for i in range(256)], np.uint8)
_TURN = np.uint64(0xD6E8FEB86659FD93)
ship_by_value(__name__)


def hashed_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text number and bucket of every word, word pair and skip-gram; bucket 0 is the constant."""
    data, offsets = words.text_bytes(column)
    text, _, _, prints = words.split_words(_WORDS[data], offsets)
    of, found = [text], [prints]
    for gap in GAPS:
        same = np.flatnonzero(text[gap:] == text[:-gap])
        of.append(text[same])
        found.append(words.mix(prints[same] * _TURN + prints[same + gap] + np.uint64(gap)))
    buckets = np.concatenate(found) >> np.uint64(64 - BITS)
    return np.concatenate(of), np.maximum(buckets.astype(np.int64), 1)


class FollowTheLeader:
    """State of the regression: each coordinate's summed gradients and their squares, side by side."""

    def __init__(self, state: np.ndarray | None = None):
        self.state = np.zeros((1 << BITS, 2), np.float32) if state is None else state.copy()

    def learn(self, at: np.ndarray, label: float) -> None:
        """Take in one text, given by its distinct buckets."""
        state = self.state[at]
        weights, squares = weights_of(state), state[:, 1]
        slope = chance(float(weights.sum())) - label
        more = squares + np.float32(slope**2)
        state[:, 0] += slope - (np.sqrt(more) - np.sqrt(squares)) / RATE * weights
        state[:, 1] = more
        self.state[at] = state


def weights_of(state: np.ndarray) -> np.ndarray:
    """Weights that minimise all past losses; 0 where the evidence stays within the L1 penalty."""
    pull = state[:, 0]
    return (np.clip(pull, -L1, L1) - pull) / ((SMOOTH + np.sqrt(state[:, 1])) / RATE + L2)


def chance(total: np.ndarray | float) -> np.ndarray | float:
    """Probability that belongs to a sum of weights."""
    return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def distinct(values: np.ndarray) -> np.ndarray:
    """Distinct values in rising order."""
    values = np.sort(values)
    return values[np.diff(values, prepend=-1) > 0]


def learn_texts(model: FollowTheLeader, column: pa.Array, labels: np.ndarray) -> None:
    """Take in texts in their order, each with its distinct features."""
    text, bucket = hashed_features(column)
    pairs = distinct(np.concatenate([text << BITS | bucket, np.arange(len(column)) << BITS]))
    edges = np.searchsorted(pairs, np.arange(len(column) + 1) << BITS)
    buckets = pairs & ((1 << BITS) - 1)
    for label, a, b in zip(labels, edges, edges[1:]):
        model.learn(buckets[a:b], label)


def score_column(weights: np.ndarray, column: pa.Array) -> np.ndarray:
    """Score of every text; a feature counts once, and only those with a weight are sorted."""
    text, bucket = hashed_features(column)
    used = np.flatnonzero(weights[bucket])
    pairs = distinct(text[used] << BITS | bucket[used])
    return chance(weights[0] + np.bincount(pairs >> BITS, weights[pairs & ((1 << BITS) - 1)], len(column)))


def fit(examples: DataFrame, shards: int, rounds: int = ROUNDS) -> np.ndarray:
    """Weights fitted on rows (shard, text, y), whose shards are stored in one piece each."""
    shared = np.zeros((1 << BITS, 2), np.float32)
    for _ in range(rounds):
        def changes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            current, model, total = None, FollowTheLeader(shared), np.zeros(shared.shape)
            for whole in batches:
                for batch in words.slices(whole, "text", SLICE):
                    shard, y = batch.column("shard").to_numpy(), batch.column("y").to_numpy()
                    cuts = [0, *(np.flatnonzero(np.diff(shard)) + 1).tolist(), len(shard)]
                    for a, b in zip(cuts, cuts[1:]):
                        if shard[a] != current:
                            total += model.state - shared
                            current, model = shard[a], FollowTheLeader(shared)
                        learn_texts(model, batch.column("text").slice(a, b - a), y[a:b])
            total += model.state - shared
            at = np.flatnonzero(total[:, 1])
            yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), pa.array(total[at, 0]), pa.array(total[at, 1])], ["at", "pull", "square"])

        found = examples.mapInArrow(changes, "at int, pull double, square double").groupBy("at").agg(
            F.sum("pull").alias("pull"), F.sum("square").alias("square")).toArrow()
        # Earlier tasks hold the old state, so it is replaced, not changed.
        shared = shared.copy()
        shared[found.column("at").to_numpy()] += np.stack([found.column("pull").to_numpy(), found.column("square").to_numpy()], 1).astype(np.float32) / shards
    return weights_of(shared)


def score_toxicity(documents: DataFrame, labels: DataFrame, learn_from: Column, id_column: str = "doc_id", text_column: str = "text",
                   label_column: str = "toxic", most_labels: int = MOST_LABELS) -> DataFrame:
    """Per row: its id, ``score`` from 0 to 1 and ``predicted``, 1 from a score of 0.5.

    Learns from rows with a 0 or 1 label that meet ``learn_from``, a condition on the
    id.  Beyond ``most_labels`` labelled ids a share of them is drawn by hash, which
    bounds the table of labels sent to every task; all texts are scored whole.

    Labels that contradict each other for one id are averaged.  NULL, empty and
    blank texts share one score; repeated rows and rows without an id are scored
    like others, from the text alone.  Without any label every score is next to 0.
    """
    scratch = Scratch(documents.sparkSession)
    marks = (labels.where(F.col(label_column).isin(0, 1) & learn_from).groupBy(F.col(id_column).alias("id"))
             .agg(F.avg(label_column).cast("double").alias("y")).where("id IS NOT NULL"))
    labelled = marks.count()
    if labelled > most_labels:
        marks = marks.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < int(most_labels / labelled * (1 << 20)))
    shards = max(1, min(labelled, most_labels) // SHARD_ROWS)
    order = F.xxhash64(F.col("id").cast("string"), F.lit("order"))
    examples = (documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
                .join(F.broadcast(marks), "id").select(F.pmod(order, F.lit(shards)).cast("int").alias("shard"), order.alias("order"), "text", "y")
                .repartition(shards, "shard").sortWithinPartitions("shard", "order", "text"))
    examples = scratch.store(examples.select("shard", "text", "y"))
    weights = fit(examples, shards)
    if not labelled:
        weights[0] = -30
    scratch.drop(examples)
    kind = documents.schema[id_column].dataType.simpleString()
    at = np.flatnonzero(weights)
    kept = weights[at].astype(np.float32)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(1 << BITS)
        table[at] = kept
        for whole in batches:
            for batch in words.slices(whole, "text", SLICE):
                score = score_column(table, batch.column("text"))
                yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(score), pa.array((score >= 0.5).astype(np.int32))],
                                                 ["id", "score", "predicted"])

    return (documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
            .mapInArrow(scored, f"id {kind}, score double, predicted int").withColumnRenamed("id", id_column))


def run_toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learned from four fifths of the labelled ones."""
    read = lambda name: spark.read.parquet(f"{folder}/{name}.parquet")
    scores = score_toxicity(read("documents"), read("labels"), fold("doc_id", 5) != 0)
    return scores.select("doc_id", F.coalesce(fold("doc_id", 5) == 0, F.lit(False)).alias("held_out"), "score", "predicted")
