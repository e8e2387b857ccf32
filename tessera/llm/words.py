"""Word fingerprints of many texts at once, on the bytes of an Arrow column.

A word is a run of bytes other than space and ``\\x09-\\x0D``; since those bytes
never occur inside a multi-byte UTF-8 character, bytes and code points agree.
This module runs inside tasks and needs only NumPy and PyArrow.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

BLOCK = 1 << 21
_RNG = np.random.RandomState(20)
_BYTES = _RNG.randint(1, 2**63 - 1, 256, dtype=np.int64).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit integers that spreads every bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string or binary column in one array, and each value's offsets; NULL is empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    if len(column) == 0 or column.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def _block_end(data: np.ndarray, offsets: np.ndarray, start: int) -> int:
    """Where to stop a block so that no word is cut."""
    end = start + BLOCK
    if end >= len(data):
        return len(data)
    text = offsets[np.searchsorted(offsets, end, "right") - 1]
    if text > start:
        return int(text)
    while end < len(data):
        spaces = np.flatnonzero(_SPACE[data[end:end + 65536]])
        stop = int(offsets[np.searchsorted(offsets, end, "left")])
        found = end + int(spaces[0]) if len(spaces) else end + 65536
        if found >= stop:
            return stop
        if len(spaces):
            return found
        end = found
    return len(data)


def split_words(data: np.ndarray, offsets: np.ndarray, fold_case: bool = True,
                ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Every word's text number, start, end and 64-bit fingerprint, in order.

    ``fold_case`` ignores the case of A-Z.  Works in blocks of about 2 MB, so
    memory beyond the results does not grow with the texts.
    """
    table = _BYTES[_LOWER] if fold_case else _BYTES
    table = np.where(_SPACE, np.uint64(0), table)
    power = inverse = np.ones(1, np.uint64)
    parts, start = [], 0
    while start < len(data):
        end = _block_end(data, offsets, start)
        block = data[start:end]
        if len(power) < len(block):
            power = np.full(len(block), _BASE); power[0] = 1
            inverse = np.full(len(block), _BASE_INVERSE); inverse[0] = 1
            np.multiply.accumulate(power, out=power)
            np.multiply.accumulate(inverse, out=inverse)
        word = ~_SPACE[block]
        breaks = np.ones(len(block) + 1, bool)
        breaks[1:-1] = False
        inner = offsets[np.searchsorted(offsets, start, "left"):np.searchsorted(offsets, end, "right")]
        breaks[inner - start] = True
        first = word.copy()
        first[1:] &= ~word[:-1] | breaks[1:-1]
        last = word.copy()
        last[:-1] &= ~word[1:] | breaks[1:-1]
        starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        if len(starts):
            sums = np.add.reduceat(table[block] * power[:len(block)], starts)
            prints = mix(sums * inverse[starts] + (ends - starts).astype(np.uint64))
            parts.append((starts + start, ends + start, prints))
        start = end
    if not parts:
        none = np.zeros(0, np.int64)
        return none, none, none, np.zeros(0, np.uint64)
    starts, ends, prints = (np.concatenate(p) for p in zip(*parts))
    return np.searchsorted(offsets, starts, "right") - 1, starts, ends, prints


def part_prints(parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """What each part of a word adds to the word's fingerprint, see :func:`joined_prints`, and its length."""
    table, power = _BYTES[_LOWER].tolist(), int(_BASE)
    sums = [sum(table[b] * pow(power, i, 2**64) for i, b in enumerate(part)) % 2**64 for part in parts]
    return np.array(sums, np.uint64), np.array([len(part) for part in parts], np.int64)


def joined_prints(prints: np.ndarray, lengths: np.ndarray, first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Fingerprints, as :func:`split_words` gives them, of words in parts: ``sizes`` of them from ``first`` on."""
    if not len(first):
        return np.zeros(0, np.uint64)
    before = np.cumsum(lengths) - lengths
    inside = before - np.repeat(before[first], sizes)
    power = np.full(int(inside.max()) + 1, _BASE)
    power[0] = 1
    np.multiply.accumulate(power, out=power)
    return mix(np.add.reduceat(prints * power[inside], first) + np.add.reduceat(lengths, first).astype(np.uint64))


def slices(batch: pa.RecordBatch, texts: str, limit: int = 1 << 23) -> list[pa.RecordBatch]:
    """Cut a batch so that each part holds about ``limit`` bytes of text, or one row."""
    return slices_by(batch, np.diff(text_bytes(batch.column(texts))[1]), limit)


def slices_by(batch: pa.RecordBatch, sizes: np.ndarray, limit: int) -> list[pa.RecordBatch]:
    """Cut a batch so that ``sizes`` of the rows of each part sum up to about ``limit``, or one row."""
    group = (np.cumsum(sizes) - sizes) // limit
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(sizes)]
    return [batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if b > a]


def count_words(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Number of words of each text."""
    first = ~_SPACE[data]
    first[1:] &= _SPACE[data[:-1]]
    inner = offsets[:-1][offsets[:-1] < len(data)]
    first[inner] = ~_SPACE[data[inner]]
    total = np.concatenate([[0], np.cumsum(first)])
    return total[offsets[1:]] - total[offsets[:-1]]
