"""Confusion counts and class-1 precision, recall and F1 in one aggregation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def binary_metrics(scored: DataFrame, label: str, prediction: str) -> DataFrame:
    """tp, fp, fn, tn and the class-1 scores; a zero denominator gives 0."""
    y, p = F.col(label), F.col(prediction)
    counts = scored.agg(F.count_if((y == 1) & (p == 1)).alias("tp"),
                        F.count_if((y == 0) & (p == 1)).alias("fp"),
                        F.count_if((y == 1) & (p == 0)).alias("fn"),
                        F.count_if((y == 0) & (p == 0)).alias("tn"))

    def ratio(num, den):
        return F.coalesce(F.try_divide(num.cast("double"), den), F.lit(0.0))

    precision = ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    recall = ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    with_scores = counts.withColumn("precision", precision).withColumn("recall", recall)
    f1 = ratio(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    return with_scores.withColumn("f1", f1).select(
        "precision", "recall", "f1", "tp", "fp", "fn", "tn")


def confusion_matrix(scored: DataFrame, label: str, prediction: str) -> DataFrame:
    """Four rows (label, prediction, n) including empty cells as 0."""
    m = binary_metrics(scored, label, prediction)
    cells = [(1, 1, "tp"), (0, 1, "fp"), (1, 0, "fn"), (0, 0, "tn")]
    return m.select(F.inline(F.array(*[
        F.struct(F.lit(a).alias(label), F.lit(b).alias(prediction), F.col(n).alias("n"))
        for a, b, n in cells])))
