"""Exact stratified train/test split, reproducible from the ids alone."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Digits of the hash that orders rows, and how many of them each pass tells apart.
HASH_DIGITS = 32
STEP = 3


def split_quotas(class_counts: dict[int, int], test_size: float) -> dict[int, int]:
    """Test rows per class: t = ceil(test_size * n) shared by largest remainder.

    Class c gets floor(n_c t / n); the rows left over go to the classes with
    the largest fractional parts, the lower label first on a tie.  Every class
    needs at least two rows.
    """
    small = [c for c, n in class_counts.items() if n < 2]
    if small:
        raise ValueError(f"classes {sorted(small)} have fewer than 2 rows")
    n = sum(class_counts.values())
    t = math.ceil(round(test_size * n, 9))
    base = {c: (class_counts[c] * t) // n for c in class_counts}
    remainders = sorted(class_counts, key=lambda c: (-((class_counts[c] * t) % n), c is None, c))
    for c in remainders[: t - sum(base.values())]:
        base[c] += 1
    return base


def _prefix_counts(hashed: DataFrame, label: str, digits: int) -> dict[object, dict[str, int]]:
    """Rows per class and leading hash digits."""
    out: dict[object, dict[str, int]] = {}
    prefix = F.substring("_hash", 1, digits).alias("prefix")
    for row in hashed.groupBy(F.col(label).alias("label"), prefix).count().collect():
        out.setdefault(row["label"], {})[row["prefix"]] = row["count"]
    return out


def cutoff_hashes(hashed: DataFrame, label: str, test_size: float) -> dict[object, str | None]:
    """Per class, the hash prefix up to which its rows are tested; None where none are.

    The range that holds the last tested row is narrowed by ``STEP`` digits a pass, so
    no pass ranks rows or brings more than 16**STEP counts per class to the driver.
    """
    digits = STEP
    counts = _prefix_counts(hashed, label, digits)
    left = split_quotas({c: sum(sizes.values()) for c, sizes in counts.items()}, test_size)
    cutoffs: dict[object, str | None] = {c: None for c, quota in left.items() if not quota}
    while True:
        unsettled = F.lit(False)
        for c, sizes in counts.items():
            if c in cutoffs:
                continue
            for prefix in sorted(sizes):
                if left[c] <= sizes[prefix]:
                    break
                left[c] -= sizes[prefix]
            if left[c] == sizes[prefix] or digits == HASH_DIGITS:
                cutoffs[c] = prefix
            else:
                unsettled = unsettled | (F.col(label).eqNullSafe(F.lit(c)) & F.col("_hash").startswith(prefix))
        if len(cutoffs) == len(left):
            return cutoffs
        digits = min(digits + STEP, HASH_DIGITS)
        counts = _prefix_counts(hashed.where(unsettled), label, digits)


def stratified_split(df: DataFrame, label: str, id_col: str, test_size: float = 0.2,
                     seed: int = 42) -> DataFrame:
    """Add ``split`` ('train' or 'test') with exact per-class test quotas.

    Rows of each class are ordered by ``md5('<seed>:<id>')`` and the first quota
    rows are tested, so the split depends on the ids and the seed only, never on
    row order or partitioning.  The last tested hash of each class is found from
    counts over the id and label columns; the rows themselves are labelled where
    they are read, without a shuffle.  Rows that share an id are always on the
    same side, so quotas are exact where ids are unique.
    """
    hashed = F.md5(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))))
    tested = F.lit(False)
    for c, cutoff in cutoff_hashes(df.select(label, hashed.alias("_hash")), label, test_size).items():
        if cutoff is not None:
            tested = tested | (F.col(label).eqNullSafe(F.lit(c))
                               & (F.substring(hashed, 1, len(cutoff)) <= cutoff))
    return df.withColumn("split", F.when(tested, "test").otherwise("train"))
