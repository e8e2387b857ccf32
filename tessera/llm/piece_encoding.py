"""Encode texts to the pieces of a SentencePiece BPE model and back, many at a time.

The distinct words of a batch are joined and their suffixes sorted; a binary search
per piece then finds everywhere it occurs.  These occurrences are edges between
positions.  Relaxing them by end position gives each word's encoding: of the edges
that end at a place, the one taken is that which merging would put after the piece
taken before it, which is unique.
"""

from __future__ import annotations

import os
import re
import sys
import types
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import words
from tessera.tasks import ship_by_value

#: A word with the spaces before it; no piece reaches from one into the next.
UNIT = re.compile(rb" *[^ ]+| +")
SLICE = 1 << 21
#: Units whose piece counts a worker keeps.
REMEMBERED = 500_000
#: Places for remembered answers on which pieces may follow each other.
SLOTS = 1 << 22
ship_by_value(__name__)


def load_pieces(model_file: str) -> dict:
    """Pieces by id with a plain space as word mark, scores and the first byte id."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    ids = range(model.vocab_size())
    usable = [not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)) for i in ids]
    return {"pieces": [model.id_to_piece(i).replace("▁", " ") if ok else "" for i, ok in zip(ids, usable)],
            "scores": [model.get_score(i) for i in ids], "first_byte": model.piece_to_id("<0x00>")}


def _prefixes(data: np.ndarray) -> np.ndarray:
    """The 8 bytes from each position as one number that sorts like them."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    out = np.zeros(len(data), np.uint64)
    for i in range(8):
        out = (out << np.uint64(8)) | padded[i:i + len(data)]
    return out


def text_units(text: str | None) -> list[bytes]:
    """Parts of a text that are encoded apart.

    A zero byte marks ends of units, and no piece holds one, so it travels as the byte 255.
    """
    return UNIT.findall(b" " + text.replace("▁", " ").encode().replace(b"\0", b"\xff")) if text else []


class PieceEncoder:
    def __init__(self, model: dict):
        self.pieces, self.first_byte = model["pieces"], model["first_byte"]
        self.other = len(self.pieces)
        self.counts: dict[bytes, int] = {}
        self.score = {p: s for p, s in zip(model["pieces"], model["scores"]) if p}
        raw = [p.encode() for p in self.pieces]
        self.raw = [*raw, b""]
        self.ids = np.array([i for i, p in enumerate(raw) if p], np.int64)
        self.sizes = np.array([len(p) for p in raw], np.int64)
        self.low = np.array([int.from_bytes(raw[i][:8].ljust(8, b"\0"), "big") for i in self.ids], np.uint64)
        self.high = np.array([int.from_bytes(raw[i][:8].ljust(8, b"\xff"), "big") for i in self.ids], np.uint64)
        width = max(map(len, raw), default=1)
        self.bytes = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in raw), np.uint8).reshape(len(raw), width)
        self.single = np.array([len(p) == 1 for p in self.pieces])
        self.answers: dict[int, bool] = {}
        self.slots, self.follows = np.full(SLOTS, -1), np.zeros(SLOTS, bool)

    def merged(self, text: str) -> list[str]:
        """Byte-pair merging of a short text, best score first, then leftmost."""
        parts = list(text)
        while len(parts) > 1:
            best = max(range(len(parts) - 1), key=lambda i: (self.score.get(parts[i] + parts[i + 1], -np.inf), -i))
            if parts[best] + parts[best + 1] not in self.score:
                break
            parts[best:best + 2] = [parts[best] + parts[best + 1]]
        return parts

    def may_follow(self, before: np.ndarray, piece: np.ndarray) -> np.ndarray:
        """Whether merging leaves ``before`` and ``piece`` apart; answers are remembered."""
        codes = before * (self.other + 1) + piece
        slot = codes * 0x9E3779B1 >> 12 & SLOTS - 1
        missed = np.flatnonzero(self.slots[slot] != codes)
        good = self.follows[slot]
        if len(missed):
            new, each = np.unique(codes[missed], return_inverse=True)
            answers = np.array([self.answer(code) for code in new.tolist()])
            good[missed] = answers[each]
            place = new * 0x9E3779B1 >> 12 & SLOTS - 1
            place, last = np.unique(place, return_index=True)
            self.slots[place], self.follows[place] = new[last], answers[last]
        return good

    def answer(self, code: int) -> bool:
        if code not in self.answers:
            a, b = divmod(code, self.other + 1)
            left = self.pieces[a] if a < self.other else ""
            right = self.pieces[b] if b < self.other else ""
            self.answers[code] = not right or self.merged(left + right) == [p for p in (left, right) if p]
        return self.answers[code]

    def edges(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and piece of every occurrence of every piece in ``data``."""
        prefix = _prefixes(data)
        suffixes = np.argsort(prefix, kind="stable")
        ordered = prefix[suffixes]
        lo, hi = np.searchsorted(ordered, self.low, "left"), np.searchsorted(ordered, self.high, "right")
        counts = hi - lo
        piece = np.repeat(self.ids, counts)
        start = suffixes[np.repeat(lo - np.cumsum(counts) + counts, counts) + np.arange(len(piece))]
        long = np.flatnonzero(self.sizes[piece] > 8)
        fits = np.ones(len(piece), bool)
        for at in range(8, self.bytes.shape[1]):
            long = long[self.sizes[piece[long]] > at]
            if not len(long):
                break
            place = start[long] + at
            same = (place < len(data)) & (data[np.minimum(place, len(data) - 1)] == self.bytes[piece[long], at])
            fits[long[~same]] = False
            long = long[same]
        return start[fits], piece[fits]

    def encode_units(self, units: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all units in a row, and where each unit's begin."""
        data = np.frombuffer(b"\0".join(units) + b"\0", np.uint8)
        sizes = np.array([len(u) for u in units])
        begin = np.concatenate([[0], np.cumsum(sizes + 1)])[:-1]
        origin = np.repeat(begin, sizes + 1)
        start, piece = self.edges(data)
        plain = np.zeros(len(data), bool)
        plain[start[self.single[piece]]] = True
        inside = np.ones(len(data), bool)
        inside[begin + sizes] = False
        heads = np.flatnonzero(((data & 0xC0) != 0x80) & inside)
        nexts = np.flatnonzero((data & 0xC0) != 0x80)
        odd = heads[~plain[heads]]
        end = np.concatenate([start + self.sizes[piece], nexts[np.searchsorted(nexts, odd, "right")]])
        start, piece = np.concatenate([start, odd]), np.concatenate([piece, np.full(len(odd), self.other)])
        level = end - origin[start]
        order = np.argsort(level.astype(np.uint16) if level.max(initial=0) < 65536 else level, kind="stable")
        start, piece, end, level = start[order], piece[order], end[order], level[order]
        taken, source = np.full(len(data) + 1, -1), np.zeros(len(data) + 1, np.int64)
        cuts = np.flatnonzero(np.diff(level, prepend=-1, append=-1))
        for a, b in zip(cuts, cuts[1:]):
            s, p, e = start[a:b], piece[a:b], end[a:b]
            before = np.where(s == origin[s], self.other, taken[s])
            good = self.may_follow(before, p)
            taken[e[good]], source[e[good]] = p[good], s[good]
        path_at, path_piece, path_start = [], [], []
        unit, at = np.arange(len(units)), begin + sizes
        while len(unit):
            path_at.append(unit), path_piece.append(taken[at]), path_start.append(source[at])
            at = source[at]
            more = at > begin[unit]
            unit, at = unit[more], at[more]
        unit, piece, start = (np.concatenate(x) for x in (path_at, path_piece, path_start))
        order = np.argsort(start, kind="stable")
        unit, piece, start = unit[order], piece[order], start[order]
        loose = piece == self.other
        width = np.where(loose, nexts[np.minimum(np.searchsorted(nexts, start, "right"), len(nexts) - 1)] - start, 1)
        ids, where = np.repeat(piece, width), np.repeat(start - np.cumsum(width) + width, width) + np.arange(width.sum())
        ids = np.where(np.repeat(loose, width), self.first_byte + data[np.minimum(where, len(data) - 1)].astype(np.int64), ids)
        return ids.astype(np.int32), np.searchsorted(np.repeat(unit, width), np.arange(len(units) + 1))

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts in a row, and where each text's begin."""
        number: dict[bytes, int] = {}
        rows = []
        for text in texts:
            found = text_units(text)
            rows.append(np.fromiter((number.setdefault(u, len(number)) for u in found), np.int64, len(found)))
        if not number:
            return np.zeros(0, np.int32), np.zeros(len(texts) + 1, np.int64)
        ids, begin = self.encode_units(list(number))
        ids[ids == self.first_byte + 255] = self.first_byte
        unit = np.concatenate(rows)
        counts = np.diff(begin)[unit]
        out = ids[np.repeat(begin[unit] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())]
        ends = np.concatenate([[0], np.cumsum(counts)])
        return out, ends[np.concatenate([[0], np.cumsum([len(r) for r in rows])])]

    def count(self, texts: list[str | None]) -> list[int]:
        """Number of pieces of each text; the counts of up to ``REMEMBERED`` units are kept for later texts."""
        rows = [text_units(text) for text in texts]
        unseen = list({unit for row in rows for unit in row if unit not in self.counts})
        if unseen:
            self.counts.update(zip(unseen, np.diff(self.encode_units(unseen)[1]).tolist()))
        totals = [sum(map(self.counts.__getitem__, row)) for row in rows]
        if len(self.counts) > REMEMBERED:
            self.counts.clear()
        return totals

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``, without the space put before the first word."""
        last = self.first_byte + 256
        joined = b"".join([bytes([i - self.first_byte]) if self.first_byte <= i < last else self.raw[i] for i in ids])
        return joined[1:].decode("utf-8", "replace")


def _encoder(model: dict) -> PieceEncoder:
    """The encoder with all it remembers, kept in each worker process."""
    kept = sys.modules.setdefault("_tessera_encoders", types.ModuleType("_tessera_encoders")).__dict__
    key = str(hash(tuple(model["pieces"])))
    if key not in kept:
        kept[key] = PieceEncoder(model)
    return kept[key]


def count_pieces(documents: DataFrame, model_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row: its id and ``n_pieces``, the length of what :func:`encode_texts` gives.

    NULL and empty texts have none.  Repeated rows and NULL ids are counted like others.
    """
    model = load_pieces(model_file)
    kind = documents.schema[id_column].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model)
        for whole in batches:
            for batch in words.slices(whole, "text", SLICE):
                counts = encoder.count(batch.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(counts, pa.int64())], ["id", "n_pieces"])

    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    return rows.mapInArrow(run, f"id {kind}, n_pieces long").withColumnRenamed("id", id_column)


def encode_texts(documents: DataFrame, model_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row: its id, ``pieces`` and whether decoding them gives the text back.

    Ids equal those of the model's own library.  The word mark ``▁`` inside a text
    counts as a space.  NULL and empty texts have no pieces.
    """
    model = load_pieces(model_file)
    kind = documents.schema[id_column].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model)
        for whole in batches:
            for batch in words.slices(whole, "text", SLICE):
                texts = batch.column("text").to_pylist()
                ids, ends = encoder.encode(texts)
                same = [encoder.decode(ids[a:b].tolist()) == (t or "").replace("▁", " ") for t, a, b in zip(texts, ends, ends[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids)), pa.array(same, pa.bool_())],
                    ["id", "pieces", "restored"])

    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    return rows.mapInArrow(run, f"id {kind}, pieces array<int>, restored boolean").withColumnRenamed("id", id_column)


def run_piece_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of every document under the model in ``TOKENIZER_DIR``."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_texts(spark.read.parquet(f"{folder}/documents.parquet"), model)
