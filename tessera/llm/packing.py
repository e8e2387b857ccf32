"""Pack documents into training sequences of several permitted lengths."""

from __future__ import annotations

import math
import os
from bisect import bisect_left, insort
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import words
from tessera.llm.piece_encoding import count_pieces
from tessera.llm.shared import Scratch
from tessera.tasks import ship_by_value

CAPACITIES = (512, 1024, 2048, 4096)
GROUP = 4096
ship_by_value(__name__)


def sequence_cost(capacity: int) -> float:
    """Relative cost of training on a sequence: a fixed part, a linear and an attention part."""
    return 64 + capacity + capacity * capacity / 16384


def best_fit(lengths: list[int], capacities: tuple[int, ...],
             cost: Callable[[int], float] = sequence_cost) -> tuple[list[int], list[int], list[int]]:
    """Bin number and offset of each piece, and each bin's final capacity.

    ``lengths`` fall and none exceeds the largest capacity.  A piece goes to the
    open bin it fills best.  If none has room, a bin opens of the size that holds
    it at the least cost per place.  At the end every bin shrinks to the cheapest
    size that holds its contents.
    """
    open_bins: list[tuple[int, int]] = []
    filled, sizes, placed, offsets = [], [], [], []
    for length in lengths:
        at = bisect_left(open_bins, (length, -1))
        if at < len(open_bins):
            room, number = open_bins.pop(at)
        else:
            room = min((c for c in capacities if c >= length), key=lambda c: (cost(c) / c, c))
            number = len(filled)
            filled.append(0)
            sizes.append(room)
        placed.append(number)
        offsets.append(filled[number])
        filled[number] += length
        if room > length:
            insort(open_bins, (room - length, number))
    return placed, offsets, [min((c for c in capacities if c >= f), key=lambda c: (cost(c), c)) for f in filled]


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in words.slices(whole, "text"):
            counts = words.count_words(*words.text_bytes(batch.column("text")))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(counts + 1, pa.int64())], ["id", "length"])


def _packed(capacities: tuple[int, ...]):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "row", "piece"], ascending=[False, True, True])
        number, offset, sizes = best_fit(group["length"].tolist(), capacities)
        return group.assign(sequence=[f"{g}-{n}" for g, n in zip(group["part"], number)], position=offset,
                            capacity=np.array(sizes, np.int64)[number])[
            ["id", "piece", "start", "length", "sequence", "position", "capacity"]]
    return run


def pack_documents(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   capacities: tuple[int, ...] = CAPACITIES, length_column: str | None = None,
                   model_file: str | None = None, group_rows: int = GROUP) -> DataFrame:
    """Where each piece of each document goes: ``id, piece, start, length, sequence, position, capacity``.

    A document is as long as ``length_column`` says, or else its pieces under the
    SentencePiece model in ``model_file`` and one end mark, or without a model its
    words and one.  Documents longer than the largest capacity are cut into pieces, so
    nothing is dropped.  Rows are dealt evenly into groups of about ``group_rows``,
    each packed by one task; the last sequences of a group, a few in a thousand,
    are all that packing everything together could save.

    NULL and empty texts take one place, and a NULL or smaller length counts as one.
    Repeated rows and NULL ids are packed like any others.
    """
    scratch = Scratch(documents.sparkSession)
    kind = documents.schema[id_column].dataType.simpleString()
    if length_column:
        sized = documents.select(F.col(id_column).alias("id"), F.greatest(F.lit(1), F.col(length_column)).cast("long").alias("length"))
    elif model_file:
        sized = count_pieces(documents, model_file, id_column, text_column).select(
            F.col(id_column).alias("id"), (F.col("n_pieces") + 1).alias("length"))
    else:
        sized = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text")).mapInArrow(
            _word_counts, f"id {kind}, length long")
    most = max(capacities)
    pieces = scratch.store(
        sized.withColumn("row", F.monotonically_increasing_id())
        .withColumn("piece", F.explode(F.sequence(F.lit(0), F.floor((F.col("length") - 1) / most).cast("int"))))
        .withColumn("start", F.col("piece").cast("long") * most)
        .withColumn("length", F.least(F.lit(most), F.col("length") - F.col("start"))))
    groups = max(1, math.ceil(pieces.count() / group_rows))
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("row", "piece"), F.lit(groups)))
    return dealt.groupBy("part").applyInPandas(
        _packed(tuple(capacities)), f"id {kind}, piece int, start long, length long, sequence string, position long, "
                                    "capacity long").withColumnRenamed("id", id_column)


def run_sequence_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 512 to 4,096 tokens of the model in ``TOKENIZER_DIR``."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), model_file=model)
