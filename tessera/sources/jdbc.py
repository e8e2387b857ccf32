"""Loading a table into an external relational database over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame


def load_staging(df: DataFrame, table: str, url: str, properties: dict[str, str] | None = None,
                 batch_size: int = 5000, connections: int | None = None) -> None:
    """Replace ``table`` in the database at ``url`` with ``df``.

    The table is dropped and recreated from ``df``'s schema, then filled with
    multi-row batches of ``batch_size`` rows; each task opens one connection,
    so ``connections`` (a repartition before the write) bounds the load the
    database sees.  Credentials come from ``properties``, never from code.
    """
    if connections:
        df = df.repartition(connections)
    options = {"batchsize": str(batch_size), "isolationLevel": "READ_COMMITTED",
               **(properties or {})}
    df.write.mode("overwrite").jdbc(url, table, properties=options)
