"""Latest-wins tables kept up to date by appending micro-batches.

A table is a log of deliveries. Each micro-batch only appends its own rows, so its cost does
not depend on the table's size, late rows rewrite nothing, and a job that stops at any point loses
nothing: the batch is appended again, and rows that are there twice are exact copies. Readers
take the greatest version of each key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fintally.operators.windows import latest_per_key


def append_batch(batch: DataFrame, path: str) -> None:
    """Add the rows of one micro-batch to the table at ``path``."""
    batch.write.mode("append").parquet(path)


def read_latest(spark: SparkSession, path: str, key: str, version: str) -> DataFrame:
    """The row with the greatest ``version`` of every ``key``."""
    return latest_per_key(spark.read.parquet(path), [key], version)
