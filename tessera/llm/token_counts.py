"""Number of word pieces of each text by a linear longest-match automaton.

Greedy longest match over a vocabulary trie with failure links: where no piece
continues, the automaton pops the pieces that are certain and goes on from what is
left, so every byte is read once and only counts are kept.
"""

from __future__ import annotations

import os
import sys
import types
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import words
from tessera.tasks import ship_by_value

DEAD = 2
MARK = "▁".encode()
ship_by_value(__name__)


def vocabulary(model_file: str) -> tuple[list[bytes], list[bytes]]:
    """Pieces that start a word, without their word mark, and all others, from a SentencePiece model.

    The bare mark is a piece too, and empty here: any piece may follow it.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    usable = [model.id_to_piece(i) for i in range(model.vocab_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    first = [p[1:].encode() for p in usable if p[0] == "▁"]
    return first, [p.encode() for p in usable if p[0] != "▁"]


class LongestMatch:
    """Transition, popped-count and end-count tables; states 0 and 1 start and continue a word.

    State 0 is where the word mark leads from state 1, so every word is read as if the
    mark stood before it.
    """

    def __init__(self, first: Iterable[bytes], later: Iterable[bytes]):
        children: list[dict[int, int]] = [{}, {MARK[0]: 3}, {}, {MARK[1]: 4}, {MARK[2]: 0}]
        whole = {1}
        for root, pieces in ((0, first), (1, later)):
            for piece in pieces:
                at = root
                for byte in piece:
                    if byte not in children[at]:
                        children[at][byte] = len(children)
                        children.append({})
                    at = children[at][byte]
                if at != 1:
                    whole.add(at)
        size = len(children)
        self.next = np.full((size, 256), DEAD, np.int32)
        self.popped = np.zeros((size, 256), np.int16)
        self.at_end = np.full(size, -1, np.int32)
        fail, pops = np.full(size, DEAD, np.int64), np.zeros(size, np.int64)
        self.at_end[1] = 0
        level = np.array([1])
        while len(level):
            back = fail[level]
            linked = back != DEAD
            known, to = level[linked], back[linked]
            self.next[known] = self.next[to]
            self.popped[known] = self.popped[to] + pops[known, None]
            self.at_end[known] = np.where(self.at_end[to] >= 0, self.at_end[to] + pops[known], -1)
            edges = [(v, byte, child) for v in level.tolist() for byte, child in children[v].items()]
            if not edges:
                break
            parent, byte, child = np.array(edges).T
            is_whole = np.array([c in whole for c in child.tolist()])
            fail[child] = np.where(is_whole, 1, self.next[fail[parent], byte])
            pops[child] = np.where(is_whole, 1, pops[parent] + self.popped[fail[parent], byte])
            self.next[parent, byte], self.popped[parent, byte] = child, 0
            level = child

    def count(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Pieces of each word; a word that the vocabulary cannot spell counts as one."""
        order = np.argsort(starts - ends, kind="stable")
        starts, lengths = starts[order], (ends - starts)[order]
        state, total = np.zeros(len(order), np.int64), np.zeros(len(order), np.int64)
        live = np.searchsorted(-lengths, -np.arange(lengths[0] if len(order) else 0), "left")
        for step, n in enumerate(live.tolist()):
            byte = data[starts[:n] + step]
            total[:n] += self.popped[state[:n], byte]
            state[:n] = self.next[state[:n], byte]
        end = self.at_end[state]
        out = np.empty(len(order), np.int64)
        out[order] = np.where(end < 0, 1, total + end)
        return out


def _automaton(pieces: tuple[list[bytes], list[bytes]]) -> LongestMatch:
    """The automaton, built once in each worker process."""
    kept = sys.modules.setdefault("_tessera_automata", types.ModuleType("_tessera_automata")).__dict__
    key = str(hash((tuple(pieces[0]), tuple(pieces[1]))))
    if key not in kept:
        kept[key] = LongestMatch(*pieces)
    return kept[key]


def count_tokens(documents: DataFrame, model_file: str, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Per row: its id, ``n_words`` and ``n_tokens`` under the model's pieces.

    NULL, empty and blank texts have none of either.  Repeated rows and NULL ids
    are counted like others.  The vocabulary travels with the tasks.
    """
    pieces = vocabulary(model_file)
    kind = documents.schema[id_column].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(pieces)
        for whole in batches:
            for batch in words.slices(whole, "text"):
                data, offsets = words.text_bytes(batch.column("text"))
                text, starts, ends, prints = words.split_words(data, offsets, fold_case=False)
                _, first, each = np.unique(prints, return_index=True, return_inverse=True)
                counts = automaton.count(data, starts[first], ends[first])[each]
                rows = batch.num_rows
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), pa.array(np.bincount(text, minlength=rows).astype(np.int64)),
                     pa.array(np.bincount(text, counts, rows).astype(np.int64))], ["id", "n_words", "n_tokens"])

    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    return rows.mapInArrow(run, f"id {kind}, n_words long, n_tokens long").withColumnRenamed("id", id_column)


def run_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Word pieces of every document under the vocabulary in ``TOKENIZER_DIR``."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(spark.read.parquet(f"{folder}/documents.parquet"), model)
