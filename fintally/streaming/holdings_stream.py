"""Streaming upsert of portfolio valuations: the latest valuation of every lot.

Valuations arrive roughly in ``valued_at`` order but may be late. Each
micro-batch is appended to a durable table, of which readers take each lot's
latest row; an older valuation or an exact repeat changes nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from fintally.operators.portfolio import LOT_COLUMNS
from fintally.sources.tables import HOLDINGS, table_stream_path
from fintally.streaming.statement_stream import state_folder
from fintally.streaming.upsert import append_batch, read_latest


def run_holdings_stream(spark: SparkSession, source: str, state: str,
                        files_per_trigger: int | None = None) -> None:
    """Add every valuation available at ``source`` to the table of valuations, then stop."""
    reader = spark.readStream.schema(spark.read.parquet(source).schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch.select(*LOT_COLUMNS), os.path.join(state, "valuations"))

    query = (reader.parquet(source).writeStream.foreachBatch(per_batch)
             .option("checkpointLocation", os.path.join(state, "checkpoint"))
             .trigger(availableNow=True).start())
    query.awaitTermination()


def latest_lots_table(spark: SparkSession, state: str) -> DataFrame:
    return read_latest(spark, os.path.join(state, "valuations"), "lot_id", "valued_at")


def streaming_latest_holdings(spark: SparkSession, folder: str) -> DataFrame:
    """The latest valuation per lot after streaming every stored valuation."""
    source = table_stream_path(folder, HOLDINGS)
    state = state_folder(spark, "streaming_latest_holdings", source)
    run_holdings_stream(spark, source, state)
    return latest_lots_table(spark, state)
