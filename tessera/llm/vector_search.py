"""Approximate nearest neighbours by an adaptive dimension scan of inverted lists.

Vectors are scaled to length one and turned by a random rotation, after which any
few dimensions estimate a distance.  Inside each probed list, candidates are scanned
in blocks of columns and dropped as soon as a test on the partial distance shows them
farther than the nearest found.  What is left is compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from tessera.llm.shared import Scratch
from tessera.tasks import ship_by_value

SAMPLE, MOST_LISTS, PROBED_SHARE, LEAST_PROBED = 20_000, 2048, 0.65, 12
BLOCK, CERTAINTY = 16, 2.1
ROWS, QUERIES = 4096, 1024
ship_by_value(__name__)


def scan(candidates: np.ndarray, ids: np.ndarray, rows: np.ndarray, queries: np.ndarray, query_rows: np.ndarray,
         rotation: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query: its position, and the ids and cosines of its ``k`` nearest candidates.

    A candidate is dropped after ``d`` of ``D`` dimensions if its partial squared
    distance, scaled by D / d, exceeds the k-th best by the factor
    (1 + CERTAINTY / sqrt(d)) squared.  Ties go to the smaller id.
    """
    lengths = np.sqrt((candidates * candidates).sum(axis=1))
    turned = ((candidates / lengths[:, None]) @ rotation).astype(np.float32)
    size = turned.shape[1]
    cuts = range(0, size, BLOCK)
    columns = [np.ascontiguousarray(turned[:, a:a + BLOCK]) for a in cuts]

    def exact(query: np.ndarray, length: float, at: np.ndarray) -> np.ndarray:
        return (candidates[at] * query).sum(axis=1) / (lengths[at] * length)

    for number, query in enumerate(queries):
        length = float(np.sqrt((query * query).sum()))
        goal = ((query / length) @ rotation).astype(np.float32)
        at = np.flatnonzero(rows != query_rows[number])
        if len(at) > 8 * k:
            seen = exact(query, length, at[:8 * k])
            limit = max(0.0, 2 - 2 * float(np.partition(seen, -k)[-k])) + 1e-6
            part = np.zeros(len(at), np.float32)
            for a, block in zip(cuts, columns):
                gap = block[at] - goal[a:a + BLOCK]
                part += np.einsum("ij,ij->i", gap, gap)
                done = min(size, a + BLOCK)
                keep = part * (size / done) <= limit * (1 + (CERTAINTY / np.sqrt(done) if done < size else 1e-3)) ** 2
                at, part = at[keep], part[keep]
        scores = exact(query, length, at)
        best = np.lexsort((ids[at], -scores))[:k]
        yield number, ids[at][best], scores[best]


def centroids(sample: np.ndarray, lists: int, rounds: int = 8) -> np.ndarray:
    """Spherical k-means on unit vectors; empty clusters keep their old centre."""
    rng = np.random.RandomState(3)
    centre = sample[rng.permutation(len(sample))[:lists]]
    for _ in range(rounds):
        nearest = np.argmax(sample @ centre.T, axis=1)
        order = np.argsort(nearest, kind="stable")
        found, first = np.unique(nearest[order], return_index=True)
        centre = centre.copy()
        centre[found] = np.add.reduceat(sample[order], first, axis=0)
        centre /= np.maximum(np.linalg.norm(centre, axis=1, keepdims=True), 1e-12)
    return centre


def _array(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 5, id_column: str = "vec_id",
                    vector_column: str = "embedding", sample: int = SAMPLE) -> DataFrame:
    """Per query row its ``k`` nearest other rows by cosine: ``query_id, rank, vec_id, score``.

    Every row is indexed; only the lists' centres are fitted on at most ``sample``
    rows, those of smallest hash.  A query reads the lists with the nearest centres,
    at least 12 and ``PROBED_SHARE`` of them, and more until they hold over ``k`` rows.  Large
    lists are split into blocks that separate tasks scan.  The share of 65 % gives a
    recall over 0.95 even on vectors without clusters; clustered ones need less.

    Vectors that are NULL, zero, not of the most frequent length, or have NULL or
    non-finite components take no part.  Rows with a repeated id are separate rows.
    """
    spark, scratch = vectors.sparkSession, Scratch(vectors.sparkSession)
    usable = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("v"),
                            F.coalesce(is_query, F.lit(False)).alias("asks")).where(
        "v IS NOT NULL AND forall(v, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity')) AND exists(v, x -> x <> 0)")
    lengths = usable.groupBy(F.size("v").alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    kind = vectors.schema[id_column].dataType.simpleString()
    schema = f"query_id {kind}, rank int, vec_id {kind}, score double"
    if lengths is None:
        return spark.createDataFrame([], schema)
    size, total = lengths["d"], lengths["count"]
    usable = usable.where(F.size("v") == size).withColumn("row", F.monotonically_increasing_id())
    drawn = np.array([r["v"] for r in usable.orderBy(F.xxhash64("id", "row"), "row").limit(sample).select("v").collect()])
    lists = int(min(MOST_LISTS, max(1, np.sqrt(total))))
    centre = centroids(drawn / np.linalg.norm(drawn, axis=1, keepdims=True), lists)
    lists = len(centre)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = np.argmax(_array(batch.column("v")) @ centre.T, axis=1).astype(np.int32)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(near)], [*batch.schema.names, "list"])

    stored = scratch.store(usable.mapInArrow(placed, f"id {kind}, v array<double>, asks boolean, row long, list int"))
    held = np.zeros(lists, np.int64)
    for r in stored.groupBy("list").count().collect():
        held[r["list"]] = r["count"]
    probes = max(LEAST_PROBED, int(np.ceil(PROBED_SHARE * lists)))

    def probing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            order = np.argsort(-(_array(batch.column("v")) @ centre.T), axis=1, kind="stable")
            reach = (np.cumsum(held[order], axis=1) <= k).sum(axis=1) + 1
            row, list_at = np.nonzero(np.arange(lists) < np.maximum(reach, probes)[:, None])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(row), batch.column("v").take(row), batch.column("row").take(row),
                 pa.array(order[row, list_at].astype(np.int32))], ["id", "v", "row", "list"])

    asked = scratch.store(stored.where("asks").select("id", "v", "row").mapInArrow(
        probing, f"id {kind}, v array<double>, row long, list int"))
    counted = {r["list"]: r["count"] for r in asked.groupBy("list").count().collect()}
    blocks = F.array(*[F.lit(int(-(-n // ROWS)) or 1) for n in held])
    sets = F.array(*[F.lit(-(-counted.get(i, 0) // QUERIES) or 1) for i in range(lists)])
    every = lambda sizes: F.explode(F.sequence(F.lit(0), F.get(sizes, F.col("list")) - 1))
    own = lambda sizes: F.pmod(F.xxhash64("row"), F.get(sizes, F.col("list"))).cast("int")
    candidates = stored.select("list", "id", "v", "row", own(blocks).alias("block"), every(sets).alias("set"))
    queries = asked.select("list", "id", "v", "row", own(sets).alias("set"), every(blocks).alias("block"))
    rotation = np.linalg.qr(np.random.RandomState(5).normal(size=(size, size)))[0]

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        parts = [pd.DataFrame({"query_id": left["id"].iloc[n], "row": left["row"].iloc[n], "vec_id": ids, "score": scores})
                 for n, ids, scores in scan(np.stack(right["v"]), right["id"].to_numpy(), right["row"].to_numpy(),
                                            np.stack(left["v"]), left["row"].to_numpy(), rotation, k)
                 ] if len(left) and len(right) else []
        return pd.concat(parts) if parts else pd.DataFrame({"query_id": [], "row": [], "vec_id": [], "score": []})

    keys = ["list", "block", "set"]
    found = queries.groupBy(*keys).cogroup(candidates.groupBy(*keys)).applyInPandas(
        search, f"query_id {kind}, row long, vec_id {kind}, score double")
    order = Window.partitionBy("row").orderBy(F.desc("score"), F.asc("vec_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def run_nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return nearest_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
