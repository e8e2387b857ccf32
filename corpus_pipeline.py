"""Turn raw documents into packed training sequences, one stage after another.

Every stage takes ``(spark, docs, folder)``, where ``docs`` is what the stage before
kept and ``folder`` holds the raw tables, and returns the documents it keeps.  The
last one returns where each piece of each document goes.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import near_dedup, packing, quality_classifier, quality_rules, secret_scan
from tessera.llm.shared import Scratch


def apply_quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the word rules or read unlike the trusted ones."""
    judged = quality_rules.judge_documents(docs, quality_rules.trusted_ids(spark, folder))
    return judged.where("kept").select(*docs.columns)


def apply_quality_classifier(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the classifier, fitted on all labelled raw ones, finds more likely bad than good."""
    read = lambda name: spark.read.parquet(f"{folder}/{name}.parquet")
    return quality_classifier.keep_good_documents(docs, read("documents"), read("labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return near_dedup.drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts and update their lengths."""
    return secret_scan.mask_secrets(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Assign every document to training sequences, measured in tokens of the model in ``TOKENIZER_DIR``."""
    return packing.pack_documents(docs, model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality rules", apply_quality_rules),
    ("quality classifier", apply_quality_classifier),
    ("near duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is written and read again."""
    scratch = Scratch(spark)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = scratch.store(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)
