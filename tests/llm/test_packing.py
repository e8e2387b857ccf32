"""Every piece is placed once, inside a sequence that is no larger than needed."""

import collections
import os
import random

from sentencepiece import SentencePieceProcessor

from tessera.llm.packing import best_fit, pack_documents


def check(rows, capacities):
    bins = collections.defaultdict(list)
    for r in rows:
        bins[r.sequence, r.capacity].append((r.position, r.length))
    assert len({s for s, _ in bins}) == len(bins)
    for (_, capacity), pieces in bins.items():
        at = 0
        for position, length in sorted(pieces):
            assert position == at
            at += length
        assert at <= capacity == min(c for c in capacities if c >= at)
    return bins


def test_whole_documents_are_packed(spark):
    rng = random.Random(1)
    texts = [(i, "w " * rng.choice([0, 1, 5, 30, 99, 100, 250])) for i in range(300)] + [(None, None), (5, "a"), (5, "a")]
    rows = pack_documents(spark.createDataFrame(texts, "doc_id long, text string"), capacities=(25, 50, 100), group_rows=50).collect()
    bins = check(rows, (25, 50, 100))
    sizes = collections.Counter()
    for r in rows:
        sizes[r.doc_id] += r.length
    expected = collections.Counter()
    for i, t in texts:
        expected[i] += len((t or "").split()) + 1
    assert sizes == expected
    assert sum(sizes.values()) > 0.9 * sum(c for _, c in bins)


def test_no_documents(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_best_fit_prefers_the_fullest_bin():
    assert best_fit([6, 5, 4, 3], (10,)) == ([0, 1, 0, 1], [0, 0, 6, 5], [10, 10])


def test_lengths_are_those_of_the_encoded_texts(spark):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = {1: "Unbelievably long words 2024", 2: None, 3: "", 4: "é☃ " * 40}
    rows = pack_documents(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), capacities=(25, 50), model_file=model).collect()
    check(rows, (25, 50))
    sizes = collections.Counter()
    for r in rows:
        sizes[r.doc_id] += r.length
    library = SentencePieceProcessor(model_file=model)
    assert sizes == {i: len(library.encode(t or "")) + 1 for i, t in texts.items()}
