"""Toxicity scores on unseen texts; the words are made up for the test."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tessera.llm import toxicity

CALM, RUDE = [f"word{i}" for i in range(300)], ["grubble", "snarfit", "zonkle"]


def texts(count, seed):
    rng = random.Random(seed)
    return [(i, " ".join(rng.choices(CALM, k=40) + ([rng.choice(RUDE).upper() + "!"] if i % 4 == 0 else []) + rng.choices(CALM, k=10))) for i in range(count)]


def accuracy(rows):
    unseen = [r for r in rows if r.doc_id is not None and r.doc_id < 900 and r.doc_id % 5 == 0]
    return np.mean([r.predicted == (r.doc_id % 4 == 0) for r in unseen])


def test_learns_and_scores_every_row(spark, monkeypatch):
    rows = texts(900, 3) + [(900, None), (901, ""), (902, " .\n"), (None, "grubble grubble"), (0, "word1"), (903, "word2 " * 400_000 + "snarfit")]
    table = spark.createDataFrame([(i, t, 0.5) for i, t in rows], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(900)] + [(None, 1), (7, None)], "doc_id long, toxic int")
    learn = F.col("doc_id") % 5 != 0
    got = toxicity.score_toxicity(table, labels, learn).collect()
    assert len(got) == len(rows) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in got)
    assert accuracy(got) > 0.97
    blank = {r.score for r in got if r.doc_id in (900, 901, 902)}
    assert len(blank) == 1 and blank.pop() < 0.5
    assert [r.predicted for r in got if r.doc_id in (None, 903)] == [1, 1]
    # Many shards, and labels drawn down to a bound.
    monkeypatch.setattr(toxicity, "SHARD_ROWS", 150)
    assert accuracy(toxicity.score_toxicity(table, labels, learn, most_labels=600).collect()) > 0.9


def test_without_labels_or_texts(spark):
    table = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert [(r.doc_id, round(r.score, 9), r.predicted) for r in toxicity.score_toxicity(table, labels, F.lit(True)).collect()] == [(1, 0.0, 0)]
    assert toxicity.score_toxicity(table.where("false"), labels, F.lit(True)).collect() == []


def test_a_feature_counts_once():
    weights = np.zeros(1 << toxicity.BITS)
    text, bucket = toxicity.hashed_features(pa.array(["b a", "a"]))
    weights[bucket[text == 1]] = 2.0
    once, thrice = toxicity.score_column(weights, pa.array(["x a", "a a a"]))
    assert once == thrice == toxicity.chance(2.0)
