"""Class weights, imputation and standardization fitted on training rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def positive_class_weight(train: DataFrame, label: str) -> DataFrame:
    """Training negatives, positives and their ratio (the boosting weight)."""
    counts = train.agg(F.count_if(F.col(label) == 0).alias("train_negatives"),
                       F.count_if(F.col(label) == 1).alias("train_positives"))
    return counts.withColumn("scale_pos_weight",
                             F.try_divide(F.col("train_negatives").cast("double"),
                                          F.col("train_positives")))


def balanced_class_weights(train: DataFrame, label: str) -> DataFrame:
    """Per class: training rows and n / (classes * n_class)."""
    per = train.groupBy(label).agg(F.count(F.lit(1)).alias("train_rows"))
    # One row per class: the window over the whole (tiny) table is bounded.
    everything = Window.partitionBy()
    n, k = F.sum("train_rows").over(everything), F.count(F.lit(1)).over(everything)
    return per.select(label, "train_rows", (n / (k * F.col("train_rows"))).alias("weight"))


def weight_column(weights: dict[int, float], label: str) -> Column:
    """Per-row weight looked up from the label."""
    out = F.lit(None).cast("double")
    for c, w in weights.items():
        out = F.when(F.col(label) == F.lit(c), F.lit(float(w))).otherwise(out)
    return out


@dataclass(frozen=True)
class Scaler:
    """Training means and population deviations of the feature columns."""

    means: dict[str, float | None]
    stds: dict[str, float]

    @classmethod
    def fit(cls, train: DataFrame, cols: Sequence[str]) -> Scaler:
        """One aggregation over the training rows; a zero deviation becomes 1."""
        row = train.agg(*[F.avg(c).alias(f"m_{c}") for c in cols],
                        *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]).first()
        means = {c: row[f"m_{c}"] for c in cols}
        stds = {c: (row[f"s_{c}"] if row[f"s_{c}"] not in (None, 0.0) else 1.0) for c in cols}
        return cls(means, stds)

    def scaled(self, c: str) -> Column:
        """(x - m) / s; a missing value stays NULL."""
        m = self.means[c] if self.means[c] is not None else 0.0
        return (F.col(c) - F.lit(m)) / F.lit(self.stds[c])

    def transform(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        cols = list(self.means)
        return df.select(*keep, *[self.scaled(c).alias(c) for c in cols])

    def filled(self, c: str, scale: bool) -> Column:
        """Feature with a missing value replaced by the training mean.

        On the standardized scale the training mean is 0.
        """
        if scale:
            return F.coalesce(self.scaled(c), F.lit(0.0))
        m = self.means[c] if self.means[c] is not None else 0.0
        return F.coalesce(F.col(c), F.lit(m))
