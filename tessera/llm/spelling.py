"""Groups rare spellings under the frequent word they differ from by one letter.

One edit changes at most two letter counts by one, so the squared distance between the
letter counts of near words is at most two.  Words of two neighbouring lengths that
agree outside a window of a few letters are laid side by side, Gram matrices of their
letter counts give all squared distances in a block at once, and the few pairs left are
compared letter by letter.  The windows cover every place an edit can have, so no pair
is missed, and no group grows with the vocabulary as a whole.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import words
from tessera.llm.shared import Scratch
from tessera.tasks import ship_by_value

SHORTEST, FEWEST, TIMES = 7, 2, 10
#: Letters in a window, and the most windows of a word: those of long words are wider.
WINDOW, WINDOWS = 3, 8
BLOCK, PADDED = 128, 48
LETTERS = "A-Za-zÀ-ÿ"
#: Place of every Latin-1 letter in the letter counts.
_PLACE = np.zeros(256, np.int64)
_PLACE[97:123], _PLACE[192:] = np.arange(26), np.arange(26, 90)
ship_by_value(__name__)


def count_runs(documents: DataFrame, shortest: int = SHORTEST, slip: int | None = None) -> DataFrame:
    """``(word, n)``: runs of letters in all of (id, text), the case of A-Z ignored.

    With ``slip`` every ``slip``-th pair of id and run, by hash, loses one letter, which
    plants misspellings whose right form is known.
    """
    # A letter lost makes a run shorter, never longer.
    pattern = re.compile(f"[{LETTERS}]{{{shortest},}}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in words.slices(whole, "text"):
                total: Counter[str] = Counter()
                for own, text in zip(batch.column("id"), batch.column("text")):
                    if not text.is_valid:
                        continue
                    found = Counter(map(re.Match.group, pattern.finditer(text.as_py().encode().lower().decode())))
                    if slip:
                        start = zlib.crc32(f"{own.as_py() if own.is_valid else ''}:".encode())
                        for word in list(found):
                            mark = zlib.crc32(word.encode(), start)
                            if mark % slip == 0:
                                cut = mark % len(word)
                                # Added apart, since another run may be spelled like this one.
                                total[word[:cut] + word[cut + 1:]] += found.pop(word)
                    total.update(found)
                kept = [w for w in total if len(w) >= shortest]
                yield pa.RecordBatch.from_arrays([pa.array(kept, pa.string()), pa.array([total[w] for w in kept], pa.int64())], ["word", "n"])

    return documents.mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def windows(word: Column) -> Column:
    """Per window: the shorter length of the pairs sought, the window's number and a hash of the letters outside it.

    A word takes part with its own length and, as the longer one, with one letter less.
    """
    size = F.length(word)

    def of(shorter: Column) -> Column:
        width = F.greatest(F.lit(WINDOW), F.ceil(shorter / WINDOWS)).cast("int")
        return F.transform(F.sequence(F.lit(0), F.ceil(shorter / width).cast("int") - 1), lambda w: F.struct(
            shorter.alias("size"), w.alias("window"), width.alias("width"),
            F.xxhash64(shorter, w, F.substr(word, F.lit(1), w * width),
                       F.substr(word, size - F.greatest(shorter - (w + 1) * width, F.lit(0)) + 1)).alias("key")))

    return F.concat(of(size), F.when(size > 1, of(size - 1)).otherwise(F.array().cast("array<struct<size:int,window:int,width:int,key:bigint>>")))


def near_pairs(found: list[bytes], key: np.ndarray, size: np.ndarray, window: np.ndarray, width: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (i < j) of rows with one key whose words are one edit apart; rows are sorted by key.

    An edit may lie in several windows; the pair is taken in that of the first letter
    that differs, so it comes up once.
    """
    lengths = np.array([len(w) for w in found])
    letters = np.frombuffer(b"".join(found), np.uint8)
    row = np.repeat(np.arange(len(found)), lengths)
    counts = np.bincount(row * 90 + _PLACE[letters], minlength=90 * len(found)).reshape(-1, 90).astype(np.float32)
    norms = (counts * counts).sum(axis=1)
    left, right = [], []
    for a in range(0, len(found), BLOCK):
        b = min(a + BLOCK, len(found))
        stop = int(np.searchsorted(key, key[b - 1], "right"))
        for c in range(a, stop, BLOCK):
            d = min(c + BLOCK, stop)
            apart = norms[a:b, None] + norms[c:d] - 2 * counts[a:b] @ counts[c:d].T
            i, j = np.nonzero((apart <= 2.5) & (key[a:b, None] == key[c:d]))
            i, j = i + a, j + c
            keep = (i < j) & (np.minimum(lengths[i], lengths[j]) == size[i])
            left.append(i[keep])
            right.append(j[keep])
    i, j = np.concatenate(left), np.concatenate(right)
    # Letters that agree from the start and from the end, on the padded outer parts of the words.
    first = np.array([w[:PADDED] for w in found], f"S{PADDED}").view(np.uint8).reshape(-1, PADDED)
    last = np.array([w[:-PADDED - 1:-1] for w in found], f"S{PADDED}").view(np.uint8).reshape(-1, PADDED)
    same = lambda table: np.where((table[i] == table[j]).all(axis=1), PADDED, (table[i] != table[j]).argmax(axis=1))
    ahead, behind = same(first), same(last)
    for k in np.flatnonzero(np.maximum(lengths[i], lengths[j]) > PADDED):
        ahead[k], behind[k] = _agreeing(found[i[k]], found[j[k]]), _agreeing(found[i[k]][::-1], found[j[k]][::-1])
    shorter = np.minimum(lengths[i], lengths[j])
    ahead = np.minimum(ahead, shorter)
    one = (ahead + behind >= np.maximum(lengths[i], lengths[j]) - 1) & (np.minimum(ahead, shorter - 1) // width[i] == window[i])
    return i[one], j[one]


def _agreeing(a: bytes, b: bytes) -> int:
    """How many letters at the start of both words agree."""
    size = min(len(a), len(b))
    apart = np.frombuffer(a, np.uint8, size) != np.frombuffer(b, np.uint8, size)
    return int(apart.argmax()) if apart.any() else size


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per row with near words: their number and the first of them by falling count, then by spelling."""
    def compared(table: pa.Table) -> pa.RecordBatch:
        found = [w.encode("latin-1") for w in table.column("word").to_pylist()]
        column = lambda name: table.column(name).to_numpy()
        i, j = near_pairs(found, column("key"), column("size"), column("window"), column("width"))
        involved = np.unique(np.concatenate([i, j]), return_index=True)[0]
        n = column("n")
        order = np.array(sorted(involved.tolist(), key=lambda r: (-n[r], found[r])), np.int64)
        rank = np.zeros(len(found), np.int64)
        rank[order] = np.arange(len(order))
        best = np.full(len(found), len(found))
        np.minimum.at(best, i, rank[j])
        np.minimum.at(best, j, rank[i])
        near = np.bincount(i, minlength=len(found)) + np.bincount(j, minlength=len(found))
        chosen = order[best[involved]] if len(order) else order
        take = lambda rows: table.column("word").take(pa.array(rows)).combine_chunks()
        return pa.RecordBatch.from_arrays([take(involved), pa.array(near[involved]), take(chosen), pa.array(n[chosen])], ["word", "n_near", "near", "near_n"])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        key = batch.column("key").to_numpy()
        if not len(key):
            continue
        cut = int(np.searchsorted(key, key[-1]))
        # The last key may go on in the next batch.
        if cut or held and held[-1].column("key")[-1].as_py() != key[0]:
            yield compared(pa.Table.from_batches([*held, batch.slice(0, cut)]))
            held = []
        held.append(batch.slice(cut))
    if held:
        yield compared(pa.Table.from_batches(held))


def spelling_forms(counts: DataFrame, times: int = TIMES) -> DataFrame:
    """Per row of distinct ``(word, n)``: ``word, form, root, n, n_near, form_n``.

    Words are near if one inserted, deleted or replaced letter turns one into the other.
    ``form`` is the near word with the largest count (the first in code-point order on a
    tie) if that is at least ``times`` the word's own, else NULL.  ``root`` follows forms
    to the last one; it is the word itself without a form.  Words may hold the letters of
    Latin-1 and have any length; NULL and empty words are left out.
    """
    scratch = Scratch(counts.sparkSession)
    counts = scratch.store(counts.where("word <> ''"))
    placed = counts.select("word", "n", F.inline(windows(F.col("word"))))
    near = placed.repartition("key").sortWithinPartitions("key").mapInArrow(_compare, "word string, n_near long, near string, near_n long")
    # Counts fall as their negatives rise, so the smallest struct is the first near word.
    best = near.groupBy(F.col("word").alias("of")).agg(
        F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near"))).alias("best"))
    chosen = -F.col("best.less") >= times * F.col("n")
    formed = scratch.store(counts.join(best, F.col("word") == F.col("of"), "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(chosen, F.col("best.near")).alias("form"),
        F.when(chosen, -F.col("best.less")).alias("form_n")))
    # Counts rise ``times`` fold with every step, which bounds the chains; each round doubles what is followed.
    most = counts.agg(F.max("n")).first()[0] or 1
    steps = max(1, math.ceil(math.log(most, times)))
    roots = formed.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(steps)) if steps > 1 else 0):
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = scratch.store(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def run_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Forms and roots of all words of seven letters or more in the documents, one run in 31 misspelled."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select(F.col("doc_id").alias("id"), "text")
    return spelling_forms(count_runs(documents, slip=31).where(F.col("n") >= FEWEST))
