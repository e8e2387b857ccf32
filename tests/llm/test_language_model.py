"""Counts are exact, probabilities sum to one at most, and the model learns its texts' pattern."""

import collections
import math
import os
import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tessera.llm import language_model as lm
from tessera.llm.piece_encoding import PieceEncoder, load_pieces

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_scores_of_odd_texts(spark):
    texts = [(i, "the cat sat on the mat " * 5) for i in range(40)] + [(90, None), (91, ""), (None, "the Cat"), (92, "zebra"), (92, "zebra")]
    rows = lm.score_texts(spark.createDataFrame(texts, "doc_id long, text string"), F.col("doc_id") >= 90, MODEL).collect()
    tokens = lambda t: (t or "").lower().split() + [None]
    counts = collections.Counter(w for i, t in texts if i is None or i < 90 for w in tokens(t))
    total = sum(counts.values())
    expected = sorted(((i, i is not None and i >= 90, len(tokens(t)), sum(w in counts for w in tokens(t)), total,
                        round(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in tokens(t)), 6)) for i, t in texts), key=str)
    assert sorted(((*r[:5], round(r.base_score, 6)) for r in rows), key=str) == expected
    assert all(r.score < 0 for r in rows)
    learned = next(r for r in rows if r.doc_id == 3)
    assert learned.score > learned.base_score


def test_each_piece_is_scored_once_with_its_context():
    pieces = load_pieces(MODEL)
    encoder = PieceEncoder(pieces)
    model = lm.Attention(np.array([p[:1] == " " for p in pieces["pieces"]] + [True]))
    rng = np.random.RandomState(0)
    model.set_spread(rng.random_sample(model.spread.shape))
    together = lm.word_scores(model, lm.pieces_of(lm.WordPieces(encoder), pa.array(["a b c", "d " * 50, None])), encoder.other)
    alone = [lm.word_scores(model, lm.pieces_of(lm.WordPieces(encoder), pa.array([t], pa.string())), encoder.other) for t in ("a b c", "d " * 50, None)]
    assert len(together) == 4 + 51 + 1
    # Texts do not see each other; where windows start may move their reach back.
    np.testing.assert_allclose(together[:4], alone[0], rtol=1e-4)
    np.testing.assert_allclose(together[-1], alone[2][0], rtol=1e-4)


def test_long_words_without_a_count_keep_their_score(spark):
    texts = [(i, "the cat sat on the mat") for i in range(20)] + [(90, ""), (91, "字" * 400), (92, "字" * 800)]
    rows = lm.score_texts(spark.createDataFrame(texts, "doc_id long, text string"), F.col("doc_id") >= 90, MODEL).collect()
    empty, long, longer = (next(r.score for r in rows if r.doc_id == i) for i in (90, 91, 92))
    assert long < empty - 350 and longer < long - 350


def test_texts_outside_the_sample_are_learned_from(spark):
    pieces = load_pieces(MODEL)
    encoder = PieceEncoder(pieces)
    # The last text is longer than any in the sample, and its words occur nowhere else.
    texts = [("the cat sat on the mat",)] * 30 + [("purple elephants juggle " * 2000,)]
    model = lm.train_attention(spark.createDataFrame(texts, "text string"), pieces)
    scores = lm.word_scores(model, lm.pieces_of(lm.WordPieces(encoder), pa.array(["purple elephants juggle purple elephants juggle"])), encoder.other)
    assert scores[1:6].mean() > -2


def test_every_table_learns_from_texts_outside_the_start(spark):
    pieces = load_pieces(MODEL)
    encoder = PieceEncoder(pieces)
    # Which word ends a line depends on how it began, three words earlier; no line is short enough for the start.
    lines = ["red one two three apple . ", "blue one two three stone . "]
    texts = [("".join(lines[(i * k >> 3) % 2] for k in range(400)),) for i in range(1, 41)]
    model = lm.train_attention(spark.createDataFrame(texts, "text string").repartition(2), pieces, most_bytes=100)
    start = lm.Attention(model.starts_word)
    used = np.unique(lm.pieces_of(lm.WordPieces(encoder), pa.array(lines))["pieces"])
    moved = {name: np.abs(getattr(model, name) - getattr(start, name)) for name in ("asks", "gives", "out", "near")}
    # Queries come first in one table, keys and values fill the other.
    for part in (moved["asks"][used, :lm.WIDTH], moved["gives"][used, :lm.WIDTH], moved["gives"][used, lm.WIDTH:], moved["out"], moved["near"]):
        assert np.median(part) > 0.01
    score = lambda text: lm.word_scores(model, lm.pieces_of(lm.WordPieces(encoder), pa.array([text])), encoder.other)[4]
    assert score(lines[0]) > -2 and score(lines[1]) > -2


def test_words_are_encoded_alike_with_and_without_memory():
    encoder = PieceEncoder(lm.load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))
    slices = [pa.array(["the cat The", None, "unheard-of ñandú 2024"]), pa.array(["cat " * 30 + "the", ""]), pa.array(["ñandú zebra the", "a"])]
    long, short = lm.WordPieces(encoder), lm.WordPieces(encoder, most=3)
    for column in slices:
        fresh = lm.pieces_of(lm.WordPieces(encoder), column)
        for known in (long, short):
            assert all((fresh[k] == v).all() for k, v in lm.pieces_of(known, column).items())


def test_stored_pieces_spell_their_words():
    pieces = load_pieces(MODEL)
    known, stored = lm.WordPieces(PieceEncoder(pieces)), lm.StoredPieces(pieces)
    texts = pa.array(["the cat The", None, "ñandú 2024 " + "字" * 40, "", "a\0b ▁x ▁ \t\n", "  ", "😀x"])
    for column in (texts, texts.slice(2, 4), texts.slice(0, 0)):
        found = lm.pieces_of(known, column)
        again = stored.read(stored.write(found, len(column)))
        again["prints"] = stored.word_prints(again)
        assert all(found[name].tolist() == again[name].tolist() for name in found)


def test_memory_of_counting_does_not_follow_the_batch():
    text = " ".join(map(str, range(40_000)))
    batch = pa.RecordBatch.from_arrays([pa.array([text] * 70)], ["text"])
    tracemalloc.start()
    try:
        counted = sum(part.column("n").to_numpy().sum() for part in lm._counts(iter([batch])))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert counted == 70 * 40_001
    assert peak < 130e6
