"""Fraud scores of transactions that arrive as a stream, from a model trained once and saved."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from tessera.plans.fraud import TRANSACTIONS, FraudModel, split_transactions, transactions
from tessera.sources.tables import table_path
from tessera.sources.warehouse import Warehouse
from tessera.streaming.progress import stream_folder


def saved_model(spark: SparkSession, wh: Warehouse, training: DataFrame) -> FraudModel:
    """The model published in ``wh``; trained on ``training`` and saved first if there is none."""
    path = wh.committed()[1].get("fraud_model")
    if path is None:
        path = wh.version_path("fraud_model")
        FraudModel.fit(split_transactions(training)).save(path)
        wh.commit({"fraud_model": path})
    return FraudModel.load(spark, path)


def stream_fraud_scores(spark: SparkSession, model: FraudModel, source: str, state: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """Score the files of ``source`` not scored before and return all scores so far.

    Spark's file sink lists a batch's files only once the batch is complete, and the
    checkpoint in ``state`` says which batches are, so a stop neither loses nor repeats
    a transaction.
    """
    arriving = (spark.readStream.schema(spark.read.parquet(source).schema)
                .option("maxFilesPerTrigger", max_files_per_trigger).parquet(source))
    query = (model.score(arriving).writeStream.format("parquet").option("path", f"{state}/scores")
             .option("checkpointLocation", f"{state}/progress").trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.schema("id bigint, fraud_probability double, prediction int").parquet(f"{state}/scores")


def run_stream_fraud_scores(spark: SparkSession, folder: str, warehouse_dir: str | None = None,
                            namespace: str = "fraud_stream") -> DataFrame:
    """Train on the transactions of ``folder`` once, then score them as they arrive.

    New files are scored with the saved model.  If a file was replaced, model and
    scores start over.
    """
    path = table_path(folder, TRANSACTIONS)
    name = hashlib.md5(path.encode()).hexdigest()[:8]
    # Written as a pattern, the path may name a single file as well as a folder.
    source = f"{folder.rstrip('/')}/{{{TRANSACTIONS}.parquet}}"
    state = stream_folder(Warehouse(spark, namespace, warehouse_dir), name, source)
    models = Warehouse(spark, f"{namespace}_{name}_{state.rsplit('_', 1)[1]}", warehouse_dir)
    return stream_fraud_scores(spark, saved_model(spark, models, transactions(spark, folder)), source, state)
