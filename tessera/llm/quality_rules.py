"""Rule-based document filter with a hashed n-gram likelihood-ratio test.

Everything is column expressions, so the whole job stays in the JVM.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.shared import free_name

BUCKETS = 8192
FLOOR = -0.22
FACTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "ratio", "base_failed", "kept")
SPACE = " \t\n\x0b\x0c\r"


def word_array(text: Column) -> Column:
    """Words of ``text``: runs without space or ``\\x09-\\x0D``; none for NULL or blank text."""
    bare = F.trim(text, F.lit(SPACE))
    return F.when(F.coalesce(F.length(bare), F.lit(0)) == 0, F.array().cast("array<string>")).otherwise(
        F.split(bare, r"[\x20\x09-\x0D]+"))


def repeated_word_count(words: Column, width: int = 8) -> Column:
    """Words inside ``width``-word windows that occur at least twice in the text.

    ``width`` is a power of two.  Window hashes are built
    by doubling: two neighbouring hashes make the hash of a window twice as wide.
    Only texts with a repeated window sort their windows to find what those cover.
    """
    def doubled(hashes: Column, reach: int) -> Column:
        if reach == width:
            return hashes
        return _let(F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(hashes, i + reach))),
                    lambda wider: doubled(wider, 2 * reach))

    single = F.transform(words, lambda w: F.xxhash64(w))
    windows = F.when(F.size(words) > width, F.slice(
        _let(single, lambda h: doubled(h, 1)), F.lit(1), F.size(words) - width + 1)).otherwise(
        F.array().cast("array<bigint>"))

    def covered(hashes: Column) -> Column:
        ordered = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def positions(rows: Column) -> Column:
            same = lambda i, j: F.coalesce(F.get(rows, i)["h"] == F.get(rows, j)["h"], F.lit(False))
            return F.sort_array(F.filter(F.transform(rows, lambda r, i: F.when(
                same(i, i - 1) | same(i, i + 1), r["i"])), lambda p: p.isNotNull()))

        def union(found: Column) -> Column:
            gaps = F.transform(found, lambda p, i: F.least(F.lit(width), F.coalesce(F.get(found, i + 1) - p, F.lit(width))))
            return F.aggregate(gaps, F.lit(0).cast("long"), lambda a, g: a + g)

        return _let(_let(ordered, positions), union)

    return _let(windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("long")).otherwise(covered(h)))


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def ngram_buckets(words: Column, buckets: int = BUCKETS) -> Column:
    """Hashed two-grams of word endings: a bucket for each word and the one after it.

    Endings rather than words keep the model dense: they repeat in every text,
    whereas most pairs of words are unique.  ``buckets`` is a power of two.
    """
    ending = lambda word: F.substring(word, -2, 2)
    return F.transform(words, lambda w, i: F.xxhash64(
        ending(w), ending(F.get(words, i + 1))).bitwiseAND(F.lit(buckets - 1)).cast("int"))


def likelihood_ratios(documents: DataFrame, trusted: DataFrame, id_column: str, text_column: str,
                      sample: int = 50_000, buckets: int = BUCKETS) -> list[float]:
    """Log ratio of each bucket's share in trusted texts to its share in all texts.

    Raw counts cover every document.  The trusted model is fitted on at most
    ``sample`` trusted ids, those of smallest hash, which is all that is broadcast.
    The result has ``buckets`` numbers whatever the size of the input.  Trusted
    shares are smoothed towards the raw ones, so without trusted texts every
    ratio is 0.
    """
    marks = (trusted.select(F.col(id_column).alias("_trusted")).where("_trusted IS NOT NULL").distinct()
             .orderBy(F.xxhash64("_trusted"), "_trusted").limit(sample))
    rows = documents.select(F.col(id_column).alias("_id"), word_array(F.col(text_column)).alias("_words"))
    grams = (rows.join(F.broadcast(marks), F.col("_id") == F.col("_trusted"), "left")
             .select(F.col("_trusted").isNotNull().cast("int").alias("good"),
                     F.explode(ngram_buckets(F.col("_words"), buckets)).alias("bucket")))
    raw, kept = [1.0] * buckets, [0.0] * buckets
    for row in grams.groupBy("bucket").agg(F.count("*").alias("n"), F.sum("good").alias("good")).collect():
        raw[row["bucket"]] += row["n"]
        kept[row["bucket"]] += row["good"]
    total, total_kept = sum(raw), sum(kept)
    return [math.log((k + buckets * r / total) / (total_kept + buckets)) - math.log(r / total)
            for k, r in zip(kept, raw)]


def text_facts(text: Column, ratios: Column, floor: float = FLOOR) -> Column:
    """Counts, likelihood ratio and verdict of one text as a struct.

    One expression over words bound once, so filtering on a field costs one pass.
    """
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    repeated_lines = F.coalesce(_let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))), F.lit(0))

    def facts(words: Column) -> Column:
        return _let(F.array_join(words, ""), lambda joined: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(joined).cast("long").alias("word_chars"),
            F.regexp_count(joined, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
            repeated_lines.cast("long").alias("n_dup_lines"),
            repeated_word_count(words).alias("n_repeat_words"),
            F.when(F.size(words) > 0, F.aggregate(ngram_buckets(words), F.lit(0.0), lambda total, b:
                   total + F.get(ratios, b)) / F.size(words)).alias("ratio")))

    def verdict(f: Column) -> Column:
        failed = (f["n_words"] < 20) | (100 * f["n_repeat_words"] > 30 * f["n_words"])
        return F.struct(*[f[name].alias(name) for name in FACTS[:-2]], failed.alias("base_failed"),
                        (~failed & (F.coalesce(f["ratio"], F.lit(0.0)) >= floor)).alias("kept"))

    return _let(_let(word_array(text), facts), verdict)


def judge_documents(documents: DataFrame, trusted: DataFrame, id_column: str = "doc_id",
                    text_column: str = "text", floor: float = FLOOR) -> DataFrame:
    """All rows of ``documents`` with their counts, score and verdict.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed``, ``ratio`` and ``kept``, replacing columns
    of those names.  ``ratio`` is the mean log-likelihood ratio per n-gram of the
    trusted texts' model to the raw corpus's; below ``floor`` a text is dropped.
    Texts of under 20 words, or with over 30 % of words in repeated passages, are
    dropped in any case.  So NULL, empty and blank texts, which have no words and
    a NULL ratio, are dropped.  Repeated rows get equal verdicts.
    """
    ratios = likelihood_ratios(documents, trusted, id_column, text_column)
    table = F.from_json(F.lit(json.dumps(ratios)), "array<double>")
    facts = free_name(documents, "_facts")
    judged = documents.withColumn(facts, text_facts(F.col(text_column), table, floor))
    return judged.withColumns({name: F.col(facts)[name] for name in FACTS}).drop(facts)


def trusted_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Ids of documents labelled as good."""
    return spark.read.parquet(f"{folder}/labels.parquet").where("quality = 1").select("doc_id")


def run_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return judge_documents(documents, trusted_ids(spark, folder)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "ratio")
