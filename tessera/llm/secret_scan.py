"""Find secrets in texts by known formats and by a battery of randomness tests.

A token that looks random is told from ordinary writing by three tests under the
hypothesis that it is ordinary: how evenly it uses its encoding's alphabet, how
often it switches between letters, capitals and digits, and how strongly
neighbouring characters are correlated.  Each text controls its own rate of false
discoveries, giving longer tokens, which carry more evidence, more of the budget.
Random base-62 tokens of 32 and more characters are found about 99 times in 100, of
24 characters about 86 times.  UUIDs are random but name things, so they count only
where a known format calls them a secret.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.tasks import ship_by_value

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
TOKEN = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
UUID = re.compile(r"(?<![0-9A-Za-z])[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}(?![0-9A-Za-z])")
CAPITALISED = re.compile(r"[A-Z][a-z]{2,}")
KINDS = ("assign", "access", "hex", "random")
#: Chance that two letters, or two neighbours' kinds, of ordinary writing agree or change.
LETTERS_AGREE, KIND_CHANGES, ORDINARY_CORRELATION = 0.065, 0.08, 0.5
ALPHA = 1e-4
ship_by_value(__name__)


def _above(changes: int, tries: int, chance: float) -> float:
    """Probability of at least ``changes`` in ``tries``, summed from ``changes`` away from the mean, where terms shrink."""
    rising = changes > tries * chance
    k = changes if rising else changes - 1
    if k < 0:
        return 1.0
    odds, total = chance / (1 - chance), 0.0
    term = math.exp(math.lgamma(tries + 1) - math.lgamma(k + 1) - math.lgamma(tries - k + 1)
                    + k * math.log(chance) + (tries - k) * math.log1p(-chance))
    while term > total * 1e-17:
        total += term
        term *= (tries - k) / (k + 1) * odds if rising else k / (tries - k + 1) / odds
        k += 1 if rising else -1
    return min(1.0, total if rising else 1 - total)


def _below(z: float) -> float:
    return 0.5 * math.erfc(-z / math.sqrt(2))


def ordinary_probability(token: str) -> float:
    """How likely an ordinary token would look as random as this one.

    The encoding is the smallest alphabet holding the token: hexadecimal, base 32
    or base 64.  Tokens without both letters and digits count as ordinary.  The whole
    token is weighed, since a secret may follow a long ruler or filling.
    """
    body = [c for c in token if c.isalnum()]
    size = len(body)
    if size < 16 or not any(c.isdigit() for c in body) or not any(c.isalpha() for c in body):
        return 1.0
    counts = Counter(body)
    letters = set(counts)
    alphabet = 16 if letters <= set("0123456789abcdef") or letters <= set("0123456789ABCDEF") else (
        32 if letters <= set("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567") else 62)
    squares = sum(n * n for n in counts.values())
    chi_squared = alphabet / size * squares - size
    pairs = (chi_squared + size) * size / alphabet - size
    expected = size * (size - 1) * max(LETTERS_AGREE, 1.5 / alphabet)
    uniformity = _below((pairs - expected) / math.sqrt(2 * expected))
    plain = CAPITALISED.sub(lambda word: word[0].lower(), "".join(body))
    kind = [0 if c.isdigit() else 1 if c.islower() else 2 for c in plain]
    runs = _above(sum(a != b for a, b in zip(kind, kind[1:])), size - 1, KIND_CHANGES)
    mean = sum(kind) / size
    spread = sum((k - mean) ** 2 for k in kind) or 1.0
    correlation = sum((a - mean) * (b - mean) for a, b in zip(kind, kind[1:])) / spread
    serial = _below((correlation - ORDINARY_CORRELATION) * math.sqrt(size))
    ordered = sorted((uniformity, runs, serial))
    return min(1.0, *(3 * p / (i + 1) for i, p in enumerate(ordered)))


def uncovered(start: int, end: int, taken: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """Parts of a span outside the sorted spans ``taken``."""
    for a, b in taken:
        if a > start:
            yield start, min(a, end)
        start = max(start, b)
        if start >= end:
            return
    yield start, end


def find_secrets(text: str) -> list[tuple[int, int, int]]:
    """(start, number of its kind, end) of every secret, in order; code points, end exclusive."""
    spans = []
    if ":" in text or "=" in text:
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    found = [(m.start(), m.end()) for m in TOKEN.finditer(UUID.sub(" " * 36, text))]
    if found:
        taken = sorted((a, b) for a, _, b in spans)
        mean = sum(b - a for a, b in found) / len(found)
        tested = sorted((ordinary_probability(text[a:b]) * mean / (b - a), a, b) for a, b in found)
        passed = max((i for i, (p, _, _) in enumerate(tested, 1) if p <= ALPHA * i / len(tested)), default=0)
        random = {(a, b) for _, a, b in tested[:passed]}
        bar = ALPHA * max(passed, 1) / len(tested)
        at = 0
        for a, b in found:
            while at < len(taken) and taken[at][1] <= a:
                at += 1
            last = at
            while last < len(taken) and taken[last][0] < b:
                last += 1
            if last == at:
                spans += [(a, 3, b)] if (a, b) in random else []
            else:
                # What known formats leave of a token is judged by itself: it may be a label or another secret.
                spans += [(x, 3, y) for x, y in uncovered(a, b, taken[at:last])
                          if ordinary_probability(text[x:y]) * mean / (y - x) <= bar]
    return sorted(spans)


def listed(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [find_secrets(value.as_py() or "") for value in batch.column("text")]
        base = [hashlib.sha256(listed([s for s in spans if s[1] < 3]).encode()).hexdigest() for spans in found]
        counts = [pa.array([sum(s[1] == kind for s in spans) for spans in found], pa.int64()) for kind in range(3)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), *counts, pa.array(base, pa.string()), pa.array(map(listed, found), pa.string())],
            ["id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])


def scan_secrets(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row: its id, the number of secrets by format, a digest of those, and all spans.

    NULL and empty texts have none.  Repeated rows give equal rows; a NULL id stays.
    """
    kind = documents.schema[id_column].dataType.simpleString()
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    return rows.mapInArrow(_scan, f"id {kind}, n_assign long, n_access long, n_hex long, base_sha256 string, "
                                  "spans string").withColumnRenamed("id", id_column)


def masked(text: str, mask: str) -> str:
    """``text`` with every secret replaced by ``mask``; overlapping ones by a single one."""
    parts, at = [], 0
    for start, _, end in find_secrets(text):
        if end <= at:
            continue
        if start >= at:
            parts += [text[at:start], mask]
        at = end
    return "".join([*parts, text[at:]])


def mask_secrets(documents: DataFrame, text_column: str = "text", mask: str = "[secret]") -> DataFrame:
    """``documents`` with secrets in ``text_column`` masked; NULL stays NULL, all else is kept."""
    place = documents.columns.index(text_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [masked(v.as_py(), mask) if v.is_valid else None for v in batch.column(place)]
            columns = list(batch.columns)
            columns[place] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

    return documents.mapInArrow(run, documents.schema)


def run_secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document."""
    return scan_secrets(spark.read.parquet(f"{folder}/documents.parquet"))
