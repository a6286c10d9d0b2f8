"""Statement and spending queries over a folder of tables.

Each function takes a SparkSession and the folder holding the tables and
returns a lazy DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fintally.operators import spending, statements
from fintally.session import reliable_checkpoint
from fintally.sources.tables import STATEMENT_LINES, STATEMENT_UPLOADS, read_table


def _inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, STATEMENT_LINES), read_table(spark, folder, STATEMENT_UPLOADS)


def _accepted(spark: SparkSession, folder: str) -> DataFrame:
    lines, uploads = _inputs(spark, folder)
    return statements.accepted_lines(lines, statements.resolve_roles(uploads))


def normalized_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Current, parsed lines of accepted uploads (internal columns included)."""
    return statements.normalize(_accepted(spark, folder))


def labelled_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised lines with merchant and keyword category."""
    return statements.with_keyword_category(normalized_lines(spark, folder))


# -- loader ----------------------------------------------------------------

def resolve_statement_roles(spark: SparkSession, folder: str) -> DataFrame:
    uploads = read_table(spark, folder, STATEMENT_UPLOADS)
    return statements.resolve_roles(uploads).select("upload_id", *statements.ROLE_FIELDS, "status")


def normalize_statement_lines(spark: SparkSession, folder: str) -> DataFrame:
    return normalized_lines(spark, folder).select(*statements.NORMALIZED_COLUMNS)


def parse_statement_amounts(spark: SparkSession, folder: str) -> DataFrame:
    return statements.parsed_amounts(_accepted(spark, folder))


def parse_statement_dates(spark: SparkSession, folder: str) -> DataFrame:
    return statements.parsed_dates(_accepted(spark, folder))


def quarantine_unparsed_lines(spark: SparkSession, folder: str) -> DataFrame:
    return statements.quarantine(_accepted(spark, folder))


def statement_line_quality(spark: SparkSession, folder: str) -> DataFrame:
    return statements.line_quality(*_inputs(spark, folder))


def upload_row_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return statements.row_reconciliation(*_inputs(spark, folder))


def statement_preview(spark: SparkSession, folder: str) -> DataFrame:
    return statements.preview(normalized_lines(spark, folder), 50)


def merge_description_fields(spark: SparkSession, folder: str) -> DataFrame:
    return statements.merge_description(*_inputs(spark, folder))


def extract_merchants(spark: SparkSession, folder: str) -> DataFrame:
    return statements.with_merchant(normalized_lines(spark, folder)).select("line_id", "merchant")


def merchant_normalization(spark: SparkSession, folder: str) -> DataFrame:
    """One canonical merchant per account for all spellings that differ in case."""
    return spending.merchant_variants(statements.with_merchant(normalized_lines(spark, folder)))


def recurring_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Merchants that an account pays in three or more consecutive months."""
    return spending.recurring_payments(statements.with_merchant(normalized_lines(spark, folder)))


def keyword_labels(spark: SparkSession, folder: str) -> DataFrame:
    return labelled_lines(spark, folder).select("line_id", "keyword_category")


# -- spending --------------------------------------------------------------

def spend_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return spending.spend_by_category(labelled_lines(spark, folder))


def monthly_spend_trend(spark: SparkSession, folder: str) -> DataFrame:
    return spending.monthly_spend_trend(normalized_lines(spark, folder))


def spend_by_merchant(spark: SparkSession, folder: str) -> DataFrame:
    return spending.spend_by_merchant(statements.with_merchant(normalized_lines(spark, folder)))


def cash_flow_totals(spark: SparkSession, folder: str) -> DataFrame:
    return spending.cash_flow_totals(normalized_lines(spark, folder))


def top_merchants(spark: SparkSession, folder: str) -> DataFrame:
    return spending.top_merchants(statements.with_merchant(normalized_lines(spark, folder)), 15)


def top_merchant(spark: SparkSession, folder: str) -> DataFrame:
    return spending.top_merchant(statements.with_merchant(normalized_lines(spark, folder)))


def top_categories(spark: SparkSession, folder: str) -> DataFrame:
    return spending.top_categories(labelled_lines(spark, folder), 3)


def biggest_transaction(spark: SparkSession, folder: str) -> DataFrame:
    return spending.biggest_transaction(normalized_lines(spark, folder))


def statement_insights(spark: SparkSession, folder: str) -> DataFrame:
    """The four parts of the card read one checkpointed copy of the narrow labelled lines."""
    lines = reliable_checkpoint(labelled_lines(spark, folder).select(
        "line_id", "account_id", "description", "amount", "amount_abs", "merchant", "keyword_category"))
    return spending.statement_insights(lines)


def running_balance(spark: SparkSession, folder: str) -> DataFrame:
    lines = normalized_lines(spark, folder).select("line_id", "account_id", "txn_ts", "amount", "amount_abs",
                                                   "direction")
    return spending.running_balance(lines).select(
        "line_id", "account_id", "txn_ts", "signed_amount", "balance")


def monthly_category_spend(spark: SparkSession, folder: str) -> DataFrame:
    return spending.monthly_category_spend(labelled_lines(spark, folder))


def approx_distinct_merchants(spark: SparkSession, folder: str) -> DataFrame:
    return spending.approx_distinct_merchants(statements.with_merchant(normalized_lines(spark, folder)))


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return spending.approx_amount_quantiles(labelled_lines(spark, folder))


def approx_top_merchants(spark: SparkSession, folder: str) -> DataFrame:
    return spending.approx_top_merchants(statements.with_merchant(normalized_lines(spark, folder)))

