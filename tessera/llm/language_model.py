"""Score texts with a causal self-attention model over subword ids.

The model looks back over a window of pieces and mixes a few dozen distributions over
the next piece, so a probability needs no sum over the vocabulary.  All its tables learn
from every training text: tasks train side by side from one starting model, and what
they learned is averaged.  Windows overlap by half and each piece is scored once, in the
half that has context.  A word's probability is that of its pieces, mixed with the
word's share in the whole training corpus.
"""

from __future__ import annotations

import copy
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm import words
from tessera.llm.piece_encoding import PieceEncoder, _encoder, load_pieces
from tessera.llm.shared import Scratch
from tessera.tasks import ship_by_value

HALF, WIDTH, MIXED = 16, 16, 48
SUM_PARTS = 32
COMMON, SAMPLE, SAMPLE_BYTES, STEPS, STEP_WINDOWS = 1 << 17, 2000, 20_000, 700, 256
WORD_SHARE = 0.25
END = np.uint64(0x5EED)
#: Bytes of text that a task works on at once.
SLICE = 1 << 20
# How far each place of a window lies before each place of its later half.
BACK = np.arange(HALF, 2 * HALF)[:, None] - np.arange(2 * HALF)
ship_by_value(__name__)


class Attention:
    """One masked attention head over piece embeddings that weighs ``MIXED`` output distributions.

    ``asks`` holds, for each piece, its query and how it weighs the distributions itself;
    ``gives`` holds its key and value.  ``gained`` are Adagrad's sums of squared slopes.
    """

    LEARNED = ("asks", "gives", "out", "near")

    def __init__(self, starts_word: np.ndarray, seed: int = 4):
        rng = np.random.RandomState(seed)
        size = len(starts_word)
        normal = lambda *shape, by=0.1: (rng.normal(size=shape) * by).astype(np.float32)
        self.asks, self.gives = normal(size, WIDTH + MIXED), normal(size, 2 * WIDTH)
        self.out, self.near = normal(WIDTH, MIXED, by=0.3), np.zeros(2 * HALF, np.float32)
        self.gained = {name: np.full(getattr(self, name).shape, 1e-2, np.float32) for name in self.LEARNED}
        self.starts_word = starts_word
        # The distributions must differ for the gates to learn which to choose.
        self.evidence = np.exp(normal(size, MIXED, by=0.7)) * np.float32(1e-3)
        self.set_spread(self.evidence)

    def set_spread(self, weights: np.ndarray) -> None:
        """Take each distribution from its column of ``weights``."""
        self.spread = (weights / weights.sum(axis=0)).astype(np.float32)
        self.boundary = self.spread[self.starts_word].sum(axis=0)

    def windows(self, pieces: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Overlapping windows of pieces, and which earlier places each place of the later half sees."""
        fill = -len(pieces) % HALF
        padded = np.concatenate([np.zeros(HALF, np.int64), pieces, np.zeros(fill, np.int64)])
        texts = np.concatenate([np.full(HALF, -1), text, np.full(fill, -2)])
        view = lambda x: np.lib.stride_tricks.sliding_window_view(x, 2 * HALF)[::HALF]
        ids, own = view(padded), view(texts)
        return ids, (own[:, None, :] == own[:, HALF:, None]) & (BACK >= 0)

    def attend(self, ids: np.ndarray, seen: np.ndarray, joined: bool = True) -> dict[str, np.ndarray]:
        """What every place of the later halves sees and how it weighs the distributions.

        ``weights`` and ``gates`` are not yet divided by their sums.  ``joined`` windows
        follow each other, so the half that two of them share is looked up once.
        """
        places = np.concatenate([ids[0, :HALF], ids[:, HALF:].ravel()]) if joined else ids.ravel()
        asks, gives = self.asks.take(ids[:, HALF:], axis=0), self.gives.take(places, axis=0)
        gives = np.lib.stride_tricks.sliding_window_view(gives, 2 * HALF, axis=0)[::HALF if joined else 2 * HALF].transpose(0, 2, 1)
        query, key, value = asks[..., :WIDTH], gives[..., :WIDTH], gives[..., WIDTH:]
        weights = query @ key.transpose(0, 2, 1)
        weights += self.near[np.maximum(BACK, 0)]
        np.exp(np.minimum(weights, 60, out=weights), out=weights)
        weights *= seen
        total = weights @ np.ones((2 * HALF, 1), np.float32)
        mixed = weights @ value
        mixed /= total
        gates = mixed.reshape(-1, WIDTH) @ self.out
        gates += asks.reshape(-1, WIDTH + MIXED)[:, WIDTH:]
        np.exp(np.minimum(gates, 60, out=gates), out=gates)
        return {"query": query, "key": key, "value": value, "weights": weights, "total": total, "mixed": mixed, "gates": gates}

    def probabilities(self, pieces: np.ndarray, text: np.ndarray, block: int = 256) -> tuple[np.ndarray, np.ndarray]:
        """log10 of each next piece's probability, and of a new word starting next, after every piece."""
        ids, seen = self.windows(pieces, text)
        follow = np.append(pieces[1:], 0)
        chance, fresh = np.empty(len(ids) * HALF, np.float32), np.empty(len(ids) * HALF, np.float32)
        follow = np.concatenate([follow, np.zeros(len(chance) - len(follow), np.int64)])
        sums = np.stack([self.boundary, np.ones(MIXED, np.float32)], axis=1)
        for a in range(0, len(ids), block):
            gates = self.attend(ids[a:a + block], seen[a:a + block])["gates"]
            at = slice(a * HALF, a * HALF + len(gates))
            starting, total = (gates @ sums).T
            chance[at] = np.einsum("ij,ij->i", gates, self.spread.take(follow[at], axis=0)) / total
            fresh[at] = starting / total
        return np.log10(np.maximum(chance, 1e-30))[:len(pieces)], np.log10(np.maximum(fresh, 1e-30))[:len(pieces)]

    def examples(self, pieces: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, ...]:
        """Windows, what their places see, the piece after each place, and whether it is of the same text."""
        ids, seen = self.windows(pieces, text)
        goal, counted = np.zeros((2, len(ids) * HALF), np.int64)
        goal[:len(pieces) - 1], counted[:len(pieces) - 1] = pieces[1:], text[1:] == text[:-1]
        return ids, seen, goal.reshape(-1, HALF), counted.reshape(-1, HALF).astype(np.float32)

    def step(self, ids: np.ndarray, seen: np.ndarray, goal: np.ndarray, counted: np.ndarray,
             joined: bool = True, rate: float = 0.4) -> tuple[np.ndarray, np.ndarray]:
        """One step of Adagrad; returns pieces and how often each distribution is expected to have given them."""
        state = self.attend(ids, seen, joined)
        gates, weights, mixed = state["gates"], state["weights"], state["mixed"].reshape(-1, WIDTH)
        ones, counted = np.ones((MIXED, 1), np.float32), counted.reshape(-1, 1)
        owed = self.spread.take(goal.ravel(), axis=0)
        owed *= gates
        owed *= counted / np.maximum(owed @ ones, 1e-30)
        gates *= counted / (gates @ ones)
        to_asks = np.empty((len(gates), WIDTH + MIXED), np.float32)
        slope = np.subtract(owed, gates, out=to_asks[:, WIDTH:])
        to_mixed = slope @ self.out.T
        to_mixed /= state["total"].reshape(-1, 1)
        level = np.einsum("ij,ij->i", mixed, to_mixed).reshape(-1, HALF, 1)
        to_mixed = to_mixed.reshape(-1, HALF, WIDTH)
        to_logits = to_mixed @ state["value"].transpose(0, 2, 1)
        to_logits -= level
        to_logits *= weights
        to_asks[:, :WIDTH] = (to_logits @ state["key"]).reshape(-1, WIDTH)
        to_gives = np.empty((*ids.shape, 2 * WIDTH), np.float32)
        to_gives[..., :WIDTH] = to_logits.transpose(0, 2, 1) @ state["query"]
        to_gives[..., WIDTH:] = weights.transpose(0, 2, 1) @ to_mixed
        to_near = np.bincount(np.maximum(BACK, 0).ravel(), to_logits.sum(axis=0).ravel(), 2 * HALF)
        every = slice(None)
        for name, (rows, total) in {
                "asks": summed_rows(ids[:, HALF:].ravel(), to_asks), "gives": summed_rows(ids.ravel(), to_gives.reshape(-1, 2 * WIDTH)),
                "out": (every, mixed.T @ slope), "near": (every, to_near.astype(np.float32))}.items():
            gained = self.gained[name][rows] + total * total
            self.gained[name][rows] = gained
            getattr(self, name)[rows] += rate * total / np.sqrt(gained)
        return summed_rows(goal.ravel(), owed)

    def train(self, pieces: np.ndarray, text: np.ndarray, steps: int = STEPS, seed: int = 9) -> None:
        """Learn from windows drawn at random; the distributions follow running expected counts."""
        rng = np.random.RandomState(seed)
        examples = self.examples(pieces, text)
        share = np.bincount(pieces, minlength=len(self.starts_word)) + 0.05
        share = (share / share.sum()).astype(np.float32)[:, None]
        counts = share * np.exp(rng.normal(size=self.spread.shape) * 0.7).astype(np.float32) * 200
        self.set_spread(counts)
        for step in range(steps):
            pick = rng.randint(0, len(examples[0]), STEP_WINDOWS)
            rows, owed = self.step(*(part[pick] for part in examples), joined=False)
            counts *= 0.995
            counts[rows] += owed
            if step % 5 == 4 or step == steps - 1:
                self.evidence = counts + share * 20
                self.set_spread(self.evidence)

    def learn(self, pieces: np.ndarray, text: np.ndarray, given: np.ndarray) -> None:
        """Learn once from every window, in order; adds to ``given`` what each distribution gave."""
        examples = self.examples(pieces, text)
        starts = range(0, len(examples[0]), STEP_WINDOWS)
        for n, a in enumerate(starts, 1):
            rows, owed = self.step(*(part[a:a + STEP_WINDOWS] for part in examples))
            given[rows] += owed
            if n % 32 == 0 or n == len(starts):
                self.set_spread(self.evidence + given)


class WordPieces:
    """Pieces of the words a task has met, so that a word is encoded once and not in every slice.

    Beyond ``most`` words it starts anew, which bounds its memory.
    """

    def __init__(self, encoder: PieceEncoder, most: int = 1 << 19):
        self.encoder, self.most = encoder, most
        self.forget()

    def forget(self) -> None:
        self.prints, self.places = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.ids, self.begin = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def find(self, prints: np.ndarray, texts: Callable[[np.ndarray], list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
        """First piece and number of pieces, in ``ids``, of words given by distinct fingerprints in rising order."""
        if len(self.prints) + len(prints) > self.most:
            self.forget()
        at = np.searchsorted(self.prints, prints)
        known = np.zeros(len(prints), bool)
        inside = at < len(self.prints)
        known[inside] = self.prints[at[inside]] == prints[inside]
        new = np.flatnonzero(~known)
        if len(new):
            ids, begin = self.encoder.encode_units(texts(new))
            places = len(self.begin) - 1 + np.arange(len(new))
            self.begin = np.concatenate([self.begin, begin[1:] + self.begin[-1]])
            self.ids = np.concatenate([self.ids, ids])
            self.prints, self.places = np.insert(self.prints, at[new], prints[new]), np.insert(self.places, at[new], places)
            at = np.searchsorted(self.prints, prints)
        places = self.places[at]
        return self.begin[places], self.begin[places + 1] - self.begin[places]


def pieces_of(known: WordPieces, column: pa.Array) -> dict[str, np.ndarray]:
    """Words and pieces of all texts in a row; every text ends with one end mark, a word of its own."""
    data, offsets = words.text_bytes(column)
    data = words._LOWER[data]
    text, starts, ends, prints = words.split_words(data, offsets)
    found, first, each = np.unique(prints, return_index=True, return_inverse=True)
    raw = data.tobytes().replace(b"\0", b"\xff")
    begin, size = known.find(found, lambda new: [b" " + raw[a:b] for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist())])
    ids = np.append(known.ids, known.encoder.other)
    begin, size = np.append(begin, len(ids) - 1), np.append(size, 1)
    spot = np.searchsorted(text, np.arange(1, len(column) + 1))
    text, prints = np.insert(text, spot, np.arange(len(column))), np.insert(prints, spot, END)
    each = np.insert(each, spot, len(found))
    sizes = size[each]
    pieces = ids[np.repeat(begin[each] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]
    return {"text": text, "prints": prints.view(np.int64), "sizes": sizes, "pieces": pieces.astype(np.int64)}


class StoredPieces:
    """Texts as the bytes of their piece ids, so that a text is encoded once and then read by every pass.

    The pieces spell the words, so the texts need not be kept beside them.
    """

    def __init__(self, pieces: dict):
        self.end = len(pieces["pieces"])
        self.kind = np.dtype("<u2" if self.end < 1 << 16 else "<u4")
        spelled = [piece.encode() for piece in pieces["pieces"]]
        # The byte 255 stands for a zero byte.
        spelled[pieces["first_byte"]:pieces["first_byte"] + 256] = [bytes([i % 255]) for i in range(256)]
        self.starts_word = np.array([piece[:1] == b" " for piece in spelled] + [True])
        self.prints, self.lengths = words.part_prints([piece.removeprefix(b" ") for piece in spelled] + [b""])

    def write(self, found: dict[str, np.ndarray], rows: int) -> pa.Array:
        """The pieces of ``rows`` texts, one binary value each."""
        counts = np.bincount(found["text"], found["sizes"], rows).astype(np.int64)
        offsets = np.concatenate([[0], np.cumsum(counts)]) * self.kind.itemsize
        data = found["pieces"].astype(self.kind)
        return pa.Array.from_buffers(pa.binary(), rows, [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)])

    def read(self, column: pa.Array) -> dict[str, np.ndarray]:
        """Text, pieces and number of pieces of every word, as :func:`pieces_of` gives them."""
        data, offsets = words.text_bytes(column)
        pieces = data.view(self.kind).astype(np.int64)
        first = np.flatnonzero(self.starts_word[pieces])
        text = np.searchsorted(offsets // self.kind.itemsize, first, "right") - 1
        return {"text": text, "sizes": np.diff(first, append=len(pieces)), "pieces": pieces}

    def word_prints(self, found: dict[str, np.ndarray]) -> np.ndarray:
        """The words' fingerprints, as :func:`pieces_of` gives them."""
        pieces, first = found["pieces"], np.cumsum(found["sizes"]) - found["sizes"]
        prints = words.joined_prints(self.prints[pieces], self.lengths[pieces], first, found["sizes"])
        return np.where(pieces[first] == self.end, END, prints).view(np.int64)


def encoded(texts: DataFrame, pieces: dict) -> DataFrame:
    """``texts`` with ``pieces``, see :class:`StoredPieces`, and the text's ``n_bytes`` in place of ``text``."""
    stored, others = StoredPieces(pieces), [c for c in texts.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordPieces(_encoder(pieces))
        for whole in batches:
            for batch in words.slices(whole, "text", SLICE):
                column = stored.write(pieces_of(known, batch.column("text")), batch.num_rows)
                size = pa.array(np.diff(words.text_bytes(batch.column("text"))[1]))
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), column, size], [*others, "pieces", "n_bytes"])

    kept = T.StructType([texts.schema[c] for c in others])
    return texts.select(*others, "text").mapInArrow(run, kept.add("pieces", T.BinaryType()).add("n_bytes", T.LongType()))


def summed_rows(where: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct numbers in ``where``, and the sum of the rows of ``values`` at each."""
    # Numbers of 16 bits are sorted by radix.
    short = where.astype(np.uint16) if where.max(initial=0) < 1 << 16 else where
    order = np.argsort(short, kind="stable")
    short = short[order]
    first = np.flatnonzero(np.append(True, short[1:] != short[:-1]))
    return short[first].astype(np.int64), np.add.reduceat(values.take(order, axis=0), first, axis=0)


def with_beginnings(found: dict[str, np.ndarray], end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Pieces and their text numbers, each text preceded by an end mark that stands for its beginning.

    Also the first word of every text, and where each word began without those marks.
    """
    first = np.flatnonzero(np.diff(found["text"], prepend=-1))
    at = np.concatenate([[0], np.cumsum(found["sizes"])])[:-1]
    pieces = np.insert(found["pieces"], at[first], end)
    return pieces, np.insert(np.repeat(found["text"], found["sizes"]), at[first], found["text"][first]), first, at


def word_scores(model: Attention, found: dict[str, np.ndarray], end: int) -> np.ndarray:
    """log10 of each word's probability given the pieces before it.

    A word's first piece is taken given that a word starts, and after its last one
    a new word must start, so the probabilities of all words sum to one at most.
    """
    sizes = found["sizes"]
    if not len(sizes):
        return np.zeros(0)
    pieces, text, first, at = with_beginnings(found, end)
    chance, fresh = model.probabilities(pieces, text)
    at = at + np.searchsorted(first, np.arange(len(sizes)), "right")
    total = np.concatenate([[0.0], np.cumsum(chance, dtype=np.float64)])
    scores = total[at + sizes - 1] - total[at - 1] - fresh[at - 1]
    return np.minimum(0.0, scores + np.where(found["pieces"][np.cumsum(sizes) - 1] == end, 0.0, fresh[at + sizes - 1]))


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in words.slices(whole, "text", 1 << 22):
            prints = words.split_words(*words.text_bytes(batch.column("text")))[3]
            found, n = np.unique(np.append(prints, np.full(batch.num_rows, END)), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["word", "n"])


def learn_from_all(model: Attention, texts: DataFrame, stored: StoredPieces) -> None:
    """Train every table of ``model`` on every text, whole; ``texts`` are :func:`encoded`.

    Each task goes on from ``model`` over its own texts and returns, in one table of
    fixed size, how far it moved what belongs to each piece.  The moves are averaged,
    weighed by how often the task met the piece, so a piece that one task alone has
    met moves as far as that task took it.
    """
    size, width = len(model.starts_word), MIXED + model.asks.shape[1] + model.gives.shape[1]
    shared = model.out.size + model.near.size
    # What no piece owns follows the pieces, in rows of the same width.
    extra = -(-shared // (width - MIXED))

    def rows(sums: np.ndarray) -> Iterator[pa.RecordBatch]:
        used = np.flatnonzero(sums[:, :MIXED].any(axis=1))
        for part in np.array_split(used, len(used) // 2048 + 1):
            yield pa.RecordBatch.from_arrays([pa.array(part.astype(np.int32)), pa.array(
                [row.tobytes() for row in sums[part].astype(np.float32, copy=False)], pa.binary())], ["piece", "sums"])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A task has a model of its own.
        start = {name: getattr(model, name).copy() for name in model.LEARNED}
        sums = np.zeros((size + extra, width), np.float32)
        for whole in batches:
            for batch in words.slices_by(whole, whole.column("n_bytes").to_numpy(), SLICE):
                model.learn(*with_beginnings(stored.read(batch.column("pieces")), stored.end)[:2], sums[:size, :MIXED])
        asks, gives, out, near = (getattr(model, name) - start[name] for name in model.LEARNED)
        sums[size:, :MIXED] = sums[:size, :MIXED].sum(axis=0)
        sums[:size, MIXED:-gives.shape[1]], sums[:size, -gives.shape[1]:] = asks, gives
        sums[size:, MIXED:] = np.resize(np.concatenate([out.ravel(), near]), (extra, width - MIXED))
        sums[:, MIXED:] *= sums[:, :MIXED].sum(axis=1, keepdims=True)
        yield from rows(sums)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((size + extra, width))
        for batch in batches:
            values = np.frombuffer(b"".join(batch.column("sums").to_pylist()), np.float32).reshape(-1, width)
            np.add.at(sums, batch.column("piece").to_numpy(), values)
        yield from rows(sums)

    kind = "piece int, sums binary"
    found = texts.select("pieces", "n_bytes").mapInArrow(gather, kind).repartition(SUM_PARTS, "piece").mapInArrow(add, kind).toArrow()
    sums = np.zeros((size + extra, width), np.float32)
    for batch in found.to_batches():
        for piece, values in zip(batch.column("piece").to_pylist(), batch.column("sums")):
            sums[piece] = np.frombuffer(values.as_buffer(), np.float32)
    given = sums[:, :MIXED]
    moved = sums[:, MIXED:] / np.maximum(given.sum(axis=1, keepdims=True), 1e-30)
    model.asks += moved[:size, :model.asks.shape[1]]
    model.gives += moved[:size, model.asks.shape[1]:]
    to_out, to_near = np.split(moved[size:].ravel()[:shared], [model.out.size])
    model.out += to_out.reshape(model.out.shape)
    model.near += to_near
    share = given[:size].sum(axis=1, keepdims=True) + 0.05
    model.set_spread(given[:size] + share / share.sum() * 20)


def train_attention(texts: DataFrame, pieces: dict, sample: int = SAMPLE, most_bytes: int = SAMPLE_BYTES,
                    kept: DataFrame | None = None) -> Attention:
    """Train on all texts, whole, in two rounds.

    The first gives all tasks of the second one model to go on from.  It takes
    ``sample`` texts of at most ``most_bytes``, those of smallest hash; the second
    takes every text, from ``kept`` where they are stored :func:`encoded`.
    """
    encoder = PieceEncoder(pieces)
    known = WordPieces(encoder)
    model = Attention(np.array([p[:1] == " " for p in pieces["pieces"]] + [True]))
    drawn = (texts.where(F.octet_length("text") <= most_bytes).orderBy(F.xxhash64("text"), "text").limit(sample)
             .select("text").toPandas()["text"])
    ids, text = [], []
    for start in range(0, len(drawn), 100):
        found = with_beginnings(pieces_of(known, pa.array(drawn[start:start + 100], pa.string())), encoder.other)
        ids.append(found[0]), text.append(found[1] + start)
    if ids:
        model.train(np.concatenate(ids), np.concatenate(text))
    learn_from_all(model, encoded(texts, pieces) if kept is None else kept, StoredPieces(pieces))
    # Scoring takes no further steps.
    model.gained = model.evidence = None
    return model


def score_texts(documents: DataFrame, held_out: Column, model_file: str, id_column: str = "doc_id",
                text_column: str = "text") -> DataFrame:
    """Per row: ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``.

    Tokens are words without the case of A-Z, then one end mark.  Counts cover every
    text that is not ``held_out``.  ``base_score`` is the add-one score by counts and
    ``score`` the model's log10 probability of the text.  Up to 131,072 of the most
    frequent words are looked up in the task; the others are joined, so no table of
    all words is held anywhere.

    NULL and empty texts are one end mark.  Repeated rows are scored alike, and rows
    without an id are learned from.  Without training texts all counts are 0.
    """
    scratch = Scratch(documents.sparkSession)
    kind = documents.schema[id_column].dataType.simpleString()
    texts = documents.select(F.col(id_column).alias("id"), F.coalesce(held_out, F.lit(False)).alias("held_out"),
                             F.col(text_column).cast("string").alias("text"))
    training = texts.where(~F.col("held_out"))
    counts = scratch.store(training.select("text").mapInArrow(_counts, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")))
    sums = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("v")).first()
    total, distinct = sums["n"], sums["v"]
    common = counts.orderBy(F.desc("n"), "word").limit(COMMON).toPandas().sort_values("word")
    common_words, common_counts = common["word"].to_numpy(np.int64), common["n"].to_numpy(np.int64)
    pieces = load_pieces(model_file)
    stored = StoredPieces(pieces)
    numbered = scratch.store(encoded(texts.withColumn("row", F.monotonically_increasing_id()), pieces))
    model = train_attention(training, pieces, kept=numbered.where(~F.col("held_out")))
    floor = np.log10(total + distinct + 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in words.slices_by(whole, whole.column("n_bytes").to_numpy(), SLICE):
                found = stored.read(batch.column("pieces"))
                scores = word_scores(model, found, stored.end)
                text, prints, rows = found["text"], stored.word_prints(found), batch.num_rows
                place = np.minimum(np.searchsorted(common_words, prints), max(len(common_words) - 1, 0))
                known = common_words[place] == prints if len(common_words) else np.zeros(len(prints), bool)
                n = np.where(known, common_counts[place] if len(common_words) else 0, 0)
                mixed = np.log10(WORD_SHARE * n / max(total, 1) + (1 - WORD_SHARE) * 10.0**scores)
                add = lambda values: np.bincount(text, np.where(known, values, 0.0), rows)
                rest = np.flatnonzero(~known)
                of = np.concatenate([np.arange(rows), text[rest]])
                zeros = np.zeros(len(rest))
                yield pa.RecordBatch.from_arrays([
                    batch.column("row").take(pa.array(of)),
                    pa.array(np.concatenate([words.mix(np.arange(rows, dtype=np.uint64)).view(np.int64), prints[rest]])),
                    pa.array(np.arange(len(of)) >= rows),
                    pa.array(np.concatenate([np.bincount(text, minlength=rows), zeros]).astype(np.int64)),
                    pa.array(np.concatenate([add(np.ones(len(text))), zeros]).astype(np.int64)),
                    pa.array(np.concatenate([add(np.log10(n + 1.0)), zeros])),
                    pa.array(np.concatenate([add(mixed), scores[rest]]))],
                    ["row", "word", "rare", "n_tokens", "n_known", "base", "score"])

    parts = numbered.select("row", "pieces", "n_bytes").mapInArrow(
        run, "row long, word long, rare boolean, n_tokens long, n_known long, base double, score double")
    rare_counts = counts.select(F.col("word").alias("w"), F.col("n").alias("c"))
    joined = parts.join(rare_counts, F.col("rare") & (F.col("word") == F.col("w")), "left")
    c = F.coalesce("c", F.lit(0))
    # The power of a long word's score is 0, so words without a count stay logarithms.
    word_part = F.when(c > 0, F.log10(WORD_SHARE * c / max(total, 1) + (1 - WORD_SHARE) * F.pow(F.lit(10.0), F.col("score")))).otherwise(
        F.col("score") + float(np.log10(1 - WORD_SHARE)))
    sums = joined.groupBy("row").agg(
        F.sum("n_tokens").alias("n_tokens"), F.sum(F.when(F.col("rare"), (c > 0).cast("long")).otherwise(F.col("n_known"))).alias("n_known"),
        F.sum(F.when(F.col("rare"), F.log10(c + 1.0)).otherwise(F.col("base"))).alias("base"),
        F.sum(F.when(F.col("rare"), word_part).otherwise(F.col("score"))).alias("score"))
    return numbered.select("row", "id", "held_out").join(sums, "row").select(
        F.col("id").cast(kind).alias(id_column), "held_out", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * float(floor)).alias("base_score"), "score")


def run_text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Model and base score of every document, learned from six sevenths of them."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    return score_texts(documents, F.crc32(F.col("doc_id").cast("string")) % 7 == 2, model)
