"""Structured Streaming jobs over arriving statement rows.

Rows are read from a file source in arrival order. Each micro-batch is parsed and labelled once and
appended to the job's durable table; readers take the latest ``received_at`` of
each ``line_id`` (see ``upsert``). Corrections therefore replace earlier versions, exact repeats
change nothing, rows of any lateness are applied, and a batch replayed after a
stop is harmless. Progress is kept in the stream's checkpoint folder.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fintally.functions.text import clean_text, missing_as_null
from fintally.operators import spending, statements
from fintally.session import checkpoint_root
from fintally.sources.tables import STATEMENT_LINES, STATEMENT_UPLOADS, read_table, table_stream_path
from fintally.streaming.upsert import append_batch, read_latest

STATE_FORMAT = "4"

DELIVERIES = "deliveries"
LABELLED = "labelled"


def state_folder(spark: SparkSession, job: str, source: str) -> str:
    """Durable folder of one streaming job over one source, under the checkpoint root."""
    place = source if "://" in source else os.path.abspath(source)
    key = hashlib.sha1(f"{STATE_FORMAT}:{place}".encode()).hexdigest()[:16]
    return os.path.join(checkpoint_root(spark), "fintally", "streams", f"{job}-{key}")


def label_deliveries(lines: DataFrame, roles: DataFrame) -> DataFrame:
    """Parsed and labelled rows of a micro-batch; those that do not parse are kept, as they may replace others."""
    description = F.coalesce(missing_as_null("description_text"), F.lit(""))
    return statements.with_keyword_category(statements.accepted_lines(lines, roles).select(
        "*", description.alias("description"), clean_text(description).alias("description_clean"),
        F.abs("amount").alias("amount_abs"), missing_as_null("direction_text").alias("direction")))


def run_statement_stream(spark: SparkSession, source: str, uploads: DataFrame, state: str,
                         tables: Iterable[str] = (DELIVERIES, LABELLED), files_per_trigger: int | None = None) -> None:
    """Process every row available at ``source`` into the job's durable tables, then stop.

    Restarting with the same ``state`` folder resumes after the last
    committed micro-batch. ``files_per_trigger`` bounds the files per batch.
    """
    roles = statements.resolve_roles(uploads)
    reader = spark.readStream.schema(spark.read.parquet(source).schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    tables = tuple(tables)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        if DELIVERIES in tables:
            append_batch(batch, os.path.join(state, DELIVERIES))
        if LABELLED in tables:
            append_batch(label_deliveries(batch, roles), os.path.join(state, LABELLED))

    query = (reader.parquet(source).writeStream.foreachBatch(per_batch)
             .option("checkpointLocation", os.path.join(state, "checkpoint"))
             .trigger(availableNow=True).start())
    query.awaitTermination()


def _run(spark: SparkSession, folder: str, job: str, table: str) -> str:
    source = table_stream_path(folder, STATEMENT_LINES)
    state = state_folder(spark, job, source)
    run_statement_stream(spark, source, read_table(spark, folder, STATEMENT_UPLOADS), state, (table,))
    return state


def current_lines_table(spark: SparkSession, state: str) -> DataFrame:
    return read_latest(spark, os.path.join(state, DELIVERIES), "line_id", "received_at")


def _latest_labelled(spark: SparkSession, state: str) -> DataFrame:
    return read_latest(spark, os.path.join(state, LABELLED), "line_id", "received_at")


def _parsed(spark: SparkSession, state: str) -> DataFrame:
    return _latest_labelled(spark, state).filter("txn_ts IS NOT NULL AND amount IS NOT NULL")


def labelled_table(spark: SparkSession, state: str) -> DataFrame:
    return _parsed(spark, state).select("line_id", "account_id", "txn_ts", "amount", "merchant", "keyword_category")


def quarantine_table(spark: SparkSession, state: str) -> DataFrame:
    return statements.quarantine(_latest_labelled(spark, state))


def monthly_totals(spark: SparkSession, state: str) -> DataFrame:
    return spending.monthly_spend_trend(_parsed(spark, state))


def account_balances(spark: SparkSession, state: str) -> DataFrame:
    signed = spending.signed_amount(F.col("direction"), F.col("amount"), F.col("amount_abs"))
    return _parsed(spark, state).groupBy("account_id").agg(
        F.sum(signed).cast("decimal(28,4)").alias("balance"), F.count(F.lit(1)).alias("lines"),
        F.max("txn_ts").alias("last_txn_ts"))


def upsert_statement_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Final merged table of statement deliveries: one row per line_id, latest version."""
    return current_lines_table(spark, _run(spark, folder, "upsert_statement_lines", DELIVERIES))


def incremental_line_categorization(spark: SparkSession, folder: str) -> DataFrame:
    """Current cleaned and keyword-labelled transactions, maintained as rows arrive."""
    return labelled_table(spark, _run(spark, folder, "incremental_line_categorization", LABELLED))


def streaming_monthly_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Per-account monthly totals kept current as rows, late and corrected ones included, arrive."""
    return monthly_totals(spark, _run(spark, folder, "streaming_monthly_spend", LABELLED))


def streaming_account_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Per-account balance, line count and last transaction time kept current as rows arrive."""
    return account_balances(spark, _run(spark, folder, "streaming_account_balance", LABELLED))
