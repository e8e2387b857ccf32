"""Near-duplicate documents by circulant MinHash and exact Jaccard similarity.

Signature: a first permutation moves a document's shingles to slots of a ring; a
second one ranks the slots.  Coordinate ``k`` is the smallest rank after turning
the ring by ``k``, so two permutations yield every coordinate.  Bands of
coordinates propose links and the full shingle sets confirm them.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import words
from tessera.llm.shared import Scratch, free_name, with_group_value, with_looked_up
from tessera.tasks import ship_by_value

RING = 1 << 20
BANDS, ROWS = 32, 5
#: Classes and shingles of one block, and shingles compared at a time.
BLOCK, SHINGLES, COLUMNS = 512, 1 << 22, 8192
ship_by_value(__name__)
ship_by_value("tessera.llm.words")


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Each text's distinct word shingles as sorted 64-bit fingerprints.

    A text with fewer words than ``size`` has its whole sequence as one shingle;
    a text without words has none.
    """
    data, offsets = words.text_bytes(column)
    text, _, _, prints = words.split_words(data, offsets)
    edges = np.searchsorted(text, np.arange(len(column) + 1))
    rolled = words.mix(prints)
    for step in range(1, size):
        rolled = words.mix(rolled[:-1] + prints[step:] * np.uint64(2 * step + 1)) if len(rolled) > 1 else rolled[:0]
    for a, b in zip(edges, edges[1:]):
        if b - a >= size:
            yield np.unique(rolled[a:b - size + 1])
        elif b > a:
            whole = words.mix(prints[a:a + 1])
            for step in range(1, b - a):
                whole = words.mix(whole + prints[a + step] * np.uint64(2 * step + 1))
            yield whole ^ np.uint64(b - a)
        else:
            yield prints[:0]


def ring_permutations(bands: int, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Slot of each fingerprint prefix, and every slot's next ``bands * rows`` ranks."""
    rng = np.random.RandomState(7)
    first = rng.permutation(RING).astype(np.int32)
    second = rng.permutation(RING).astype(np.uint32)
    width = bands * rows
    ring = np.concatenate([second, second[:width - 1]])
    return first, np.lib.stride_tricks.sliding_window_view(ring, width)


def band_keys(shingles: np.ndarray, tables: tuple[np.ndarray, np.ndarray], bands: int,
              rows: int) -> np.ndarray:
    """One 64-bit key per band of the circulant signature."""
    first, turned = tables
    slots = first[(shingles >> np.uint64(44)).astype(np.int64)]
    low = turned[slots[:4096]].min(axis=0)
    for a in range(4096, len(slots), 4096):
        np.minimum(low, turned[slots[a:a + 4096]].min(axis=0), out=low)
    keys = np.arange(1, bands + 1, dtype=np.uint64)
    for column in low.reshape(bands, rows).T:
        keys = words.mix(keys + column.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return keys.view(np.int64)


def _profiles(size: int, bands: int, rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = ring_permutations(bands, rows)
        for whole in batches:
            for batch in words.slices(whole, "text"):
                counts, names, keys = [], [], []
                for found in shingle_sets(batch.column("text"), size):
                    counts.append(len(found))
                    names.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest() if len(found) else None)
                    keys.append(band_keys(found, tables, bands, rows).tobytes() if len(found) else None)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), batch.column("text_key"), pa.array(counts, pa.int64()),
                     pa.array(names, pa.binary()), pa.array(keys, pa.binary())],
                    ["doc_id", "text_key", "n_shingles", "node", "bands"])
    return run


def _split_bands(bands: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.frombuffer(b"".join(batch.column("bands").to_pylist()), np.int64)
            row = np.repeat(np.arange(batch.num_rows), bands)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys), batch.column("node").take(row), batch.column("n_shingles").take(row)],
                ["band", "node", "n"])
    return run


def _sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in words.slices(whole, "text"):
                found = [s.tobytes() for s in shingle_sets(batch.column("text"), size)]
                yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(found, pa.binary())],
                                                 ["node", "shingles"])
    return run


def _confirmed(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch.column("set_a"), batch.column("set_b")):
                a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
                both = np.concatenate([a, b])
                both.sort(kind="stable")
                common = int((both[1:] == both[:-1]).sum())
                keep.append(100 * common >= percent * (len(a) + len(b) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return run


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b).

    Each round, nodes join their neighbour of the smallest hashed name and links
    are rewritten to those; the number of nodes left falls by a constant factor.
    Sums are reduced before every shuffle, so a node with most links is no
    bottleneck.  Links never leave the executors.
    """
    left = scratch.store(links.where("a <> b").select("a", "b").distinct())
    roots = None
    while not left.isEmpty():
        ends = left.select(F.explode(F.array(
            F.struct(F.col("a").alias("node"), F.col("b").alias("near")),
            F.struct(F.col("b").alias("node"), F.col("a").alias("near")))).alias("e")).select("e.*")
        rank = lambda c: F.struct(F.xxhash64(c).alias("h"), F.col(c).alias("v"))
        step = scratch.store(
            ends.groupBy("node").agg(F.min(rank("near")).alias("low"))
            .select("node", F.least("low", rank("node"))["v"].alias("to")))
        to = lambda side: step.select(F.col("node").alias(side), F.col("to").alias(f"to_{side}"))
        rest = scratch.store(
            left.join(to("a"), "a").join(to("b"), "b").where("to_a <> to_b")
            .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct())
        if roots is None:
            merged = step.withColumnRenamed("to", "root")
        else:
            moved = step.select(F.col("node").alias("root"), "to")
            merged = scratch.store(with_looked_up(roots, "root", moved, F.col("node"))
                                   .select("node", F.coalesce("to", "root").alias("root")))
            scratch.drop(roots, step)
        scratch.drop(left)
        roots, left = merged, rest
    return roots if roots is not None else left.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _block_links(percent: int):
    def run(table: pa.Table) -> pa.Table:
        nodes, roots = table.column("node").to_pylist(), np.unique(table.column("root").to_pylist(), return_inverse=True)[1]
        left = np.array(table.column("left").to_pylist(), bool)
        if left.all() or not left.any():
            return pa.table({"a": pa.array([], pa.binary()), "b": pa.array([], pa.binary())})
        sets = [np.frombuffer(x, np.uint64) for x in table.column("shingles").to_pylist()]
        sizes = np.array([len(x) for x in sets])
        shingle = np.unique(np.concatenate(sets), return_inverse=True)[1]
        row = np.repeat(np.arange(len(sets)), sizes)
        order = np.argsort(shingle, kind="stable")
        shingle, row = shingle[order], row[order]
        common = np.zeros((int(left.sum()), int((~left).sum())), np.float32)
        for at in range(0, int(shingle[-1]) + 1, COLUMNS):
            a, b = np.searchsorted(shingle, (at, at + COLUMNS))
            has = np.zeros((len(sets), COLUMNS), np.float32)
            has[row[a:b], shingle[a:b] - at] = 1
            common += has[left] @ has[~left].T
        total = sizes[left][:, None] + sizes[~left] - common
        alike = (100 * common.astype(np.float64) >= percent * total) & (roots[left][:, None] != roots[~left])
        x, y = np.nonzero(alike)
        # One link for each pair of components says as much as all of them.
        pairs = roots[left][x] * (roots.max() + 1) + roots[~left][y]
        x, y = (v[np.unique(pairs, return_index=True)[1]] for v in (x, y))
        lefts, rights = np.flatnonzero(left)[x], np.flatnonzero(~left)[y]
        return pa.table({"a": pa.array([nodes[i] for i in lefts], pa.binary()), "b": pa.array([nodes[i] for i in rights], pa.binary())})
    return run


def _links_between_components(shared: DataFrame, roots: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between classes of one bucket that ``roots`` has in different components.

    Of every bucket, classes outside its largest component are compared with all
    others.  Both sides are dealt into blocks of about ``BLOCK`` shingle rows.
    """
    placed = shared.join(roots, "node", "left").select("band", "node", "n", F.coalesce("root", "node").alias("root"))
    parts = placed.groupBy("band", "root").agg(F.count("*").alias("k"), F.sum("n").alias("w"))
    apart = parts.groupBy("band").agg(
        F.max(F.struct("k", "root"))["root"].alias("main"), F.count("*").alias("roots"), F.sum("k").alias("m"), F.sum("w").alias("w"),
        F.max("k").alias("most")).where("roots > 1")
    blocks = lambda rows: F.greatest(F.ceil(rows / BLOCK), F.ceil(F.col("w") / SHINGLES)).cast("int")
    rest = placed.join(apart.select("band", "main", blocks(F.col("m") - F.col("most")).alias("ls"), blocks(F.col("m")).alias("rs")), "band")
    spot = lambda count: F.pmod(F.xxhash64("node"), F.col(count)).cast("int")
    every = lambda count: F.sequence(F.lit(0), F.col(count) - 1)
    right = rest.select("band", "node", "root", F.lit(False).alias("left"), F.explode(every("ls")).alias("l"), spot("rs").alias("r"))
    left = rest.where("root <> main").select("band", "node", "root", F.lit(True).alias("left"), spot("ls").alias("l"), F.explode(every("rs")).alias("r"))
    dealt = left.union(right)
    both = dealt.join(sets, "node")
    return both.groupBy("band", "l", "r").applyInArrow(_block_links(percent), "a binary, b binary").distinct()


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    size: int = 5, percent: int = 80, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """Per row: ``doc_id, n_shingles, component_id, kept, group, text_key`` of the near-duplicate groups.

    Documents are linked when 100 * |A and B| >= ``percent`` * |A or B| over their
    sets of distinct ``size``-word shingles.  ``component_id`` is the smallest id
    reachable over links and ``kept`` marks the row that has it.  With 32 bands of
    5 coordinates a pair at 0.8 similarity is missed about 3 times in a million
    and closer pairs less often.

    Rows with equal sets form one class, so copies are compared once.  In each
    bucket every class is compared with one leader, which merges most of a large
    group.  Classes of one bucket that are still apart are then compared in blocks
    of bounded size that return confirmed links only, so no pair between components
    is left untested.

    NULL and empty texts have no shingles, are linked with nothing and stand
    alone, without a ``group``.  Repeated ids are separate rows.  NULL ids are grouped like others; a
    group's id is its smallest non-NULL one.  Extra columns are ignored.
    """
    scratch = Scratch(documents.sparkSession)
    texts = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    texts = texts.withColumn("text_key", F.xxhash64("text"))
    profiles = scratch.store(texts.mapInArrow(
        _profiles(size, bands, rows), "doc_id long, text_key long, n_shingles long, node binary, bands binary"))
    classes = scratch.store(
        profiles.where("node IS NOT NULL").groupBy("node")
        .agg(F.first("bands").alias("bands"), F.first("n_shingles").alias("n_shingles"),
             F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "text_key")).alias("found")))
    entries = classes.mapInArrow(_split_bands(bands), "band long, node binary, n long")
    buckets = entries.groupBy("band").agg(F.count("*").alias("members"), F.min("node").alias("leader")).where("members > 1")
    shared = scratch.store(entries.join(buckets.select("band", "leader"), "band"))

    needed = shared.select("node").distinct().join(classes.select("node", "found"), "node")
    sets = scratch.store(
        texts.join(needed.select("node", F.col("found.doc_id").alias("id"), F.col("found.text_key").alias("key")),
                   F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key")))
        .select("node", "text").mapInArrow(_sets(size), "node binary, shingles binary")
        .dropDuplicates(["node"]))

    def confirm(pairs: DataFrame) -> DataFrame:
        side = lambda x: sets.select(F.col("node").alias(x), F.col("shingles").alias(f"set_{x}"))
        return scratch.store(pairs.join(side("b"), "b").join(side("a"), "a")
                             .select("a", "b", "set_a", "set_b").mapInArrow(_confirmed(percent), "a binary, b binary"))

    alike = lambda n, m: 100 * F.least(n, m) >= percent * F.greatest(n, m)
    sizes = shared.select(F.col("node").alias("a"), F.col("n").alias("n_a")).distinct()
    stars = shared.where("node <> leader").select(F.col("leader").alias("a"), F.col("node").alias("b"), "n").distinct()
    links = confirm(stars.join(sizes, "a").where(alike(F.col("n"), F.col("n_a"))).select("a", "b"))
    roots = connected_components(links, scratch)
    found = _links_between_components(shared, roots, sets, percent)
    roots = connected_components(links.union(found), scratch)

    home = classes.join(roots, "node", "left").select("node", F.coalesce("root", "node").alias("root"), F.col("found.doc_id").alias("low"))
    groups = scratch.store(with_group_value(home.where("root IS NOT NULL"), "root", F.min("low"), "component_id", F.col("node"))
                           .select("node", "component_id", "root"))
    return _placed(profiles, groups)


def _placed(profiles: DataFrame, groups: DataFrame) -> DataFrame:
    joined = profiles.select("doc_id", "n_shingles", "node", "text_key").join(groups, "node", "left")
    component = F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return joined.select("doc_id", "n_shingles", component.alias("component_id"),
                         F.col("doc_id").eqNullSafe(component).alias("kept"), F.col("root").alias("group"), "text_key")


def drop_near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options) -> DataFrame:
    """``documents`` with one row of each near-duplicate group, that of the smallest id.

    Of rows that share this id, one stays.  Texts without words are all kept, and so
    are all other columns, whatever their names.
    """
    at, key, copies, own = (free_name(documents, name) for name in ("_id", "_key", "_copies", "_text_key"))
    scratch = Scratch(documents.sparkSession)
    found = scratch.store(near_duplicates(documents, id_column, text_column, **options).where("group IS NOT NULL"))
    rows = found.groupBy("group", "doc_id", "text_key").agg(F.count("*").alias("copies"))
    winners = scratch.store(rows.groupBy("group").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "text_key", "copies")).alias("w"))
        .select(F.col("w.doc_id").alias(at), F.col("w.text_key").alias(key), F.col("w.copies").alias(copies)))
    # No words, no shingles: such texts form no group and bypass the lookup.
    blank = F.length(F.regexp_replace(F.coalesce(F.col(text_column), F.lit("")), r"[\x20\x09-\x0D]+", "")) == 0
    texts = documents.withColumn(own, F.xxhash64(F.col(text_column).cast("string")))

    def chosen(which: DataFrame) -> DataFrame:
        return texts.join(which, F.col(id_column).cast("long").eqNullSafe(F.col(at)) & (F.col(own) == F.col(key)))

    kept = chosen(winners.where(F.col(copies) == 1)).select(*documents.columns).union(documents.where(blank))
    repeated = winners.where(F.col(copies) > 1)
    if repeated.isEmpty():
        return kept
    return kept.union(chosen(repeated).dropDuplicates([at, key]).select(*documents.columns))


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the documents table over two-word shingles."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    return near_duplicates(documents, size=2).drop("group", "text_key")
