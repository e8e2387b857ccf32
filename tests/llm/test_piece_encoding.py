"""Pieces equal those of the reference library, and decode to the text."""

import os
import random

from sentencepiece import SentencePieceProcessor

from tessera.llm.piece_encoding import PieceEncoder, encode_texts, load_pieces

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_pieces_match_the_library():
    rng = random.Random(2)
    parts = ["the", "ing", "tion", " ", "  ", "\n", "é", "☃", "Ａ", "über", "schön", "a", "B", "12", ".", "\t", "𝔘", "▁", "\0", "password="]
    texts = ["", None, " ", "a", "   a   ", "x" * 300, *["".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(400)]]
    library, encoder = SentencePieceProcessor(model_file=MODEL), PieceEncoder(load_pieces(MODEL))
    ids, ends = encoder.encode(texts)
    for text, a, b in zip(texts, ends, ends[1:]):
        assert ids[a:b].tolist() == library.encode(text or ""), repr(text)
        assert encoder.decode(ids[a:b].tolist()) == (text or "").replace("▁", " ")
    for part in (texts, texts[::-1]):
        assert encoder.count(part) == [len(library.encode(text or "")) for text in part]


def test_rows_are_kept(spark):
    rows = spark.createDataFrame([(1, "a b"), (None, ""), (1, "a b"), (2, None)], "doc_id long, text string")
    got = encode_texts(rows, MODEL).collect()
    assert [(r.doc_id, len(r.pieces), r.restored) for r in got] == [(1, 2, True), (None, 0, True), (1, 2, True), (2, 0, True)]
