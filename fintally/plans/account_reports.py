"""Queries over a folder of tables that follow accounts over time or compare them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fintally.operators import history, payments
from fintally.plans.statement_reports import labelled_lines, normalized_lines
from fintally.sources.tables import ACCOUNTS, HOLDINGS, read_table


def monthly_net_worth(spark: SparkSession, folder: str) -> DataFrame:
    """Bank balance plus portfolio value of every account at each month end."""
    return history.monthly_net_worth(normalized_lines(spark, folder), read_table(spark, folder, HOLDINGS))


def missing_statement_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Days between an account's first and last statement that no file covers, to ask for the missing exports."""
    return history.missing_periods(normalized_lines(spark, folder))


def unusual_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Payments far above what the account usually pays in that category."""
    return payments.unusual_payments(labelled_lines(spark, folder))


def peer_spending_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Each account's spending by category beside what is typical in its segment."""
    return payments.peer_comparison(labelled_lines(spark, folder), read_table(spark, folder, ACCOUNTS))


def spending_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Next month's spending per account and category, with earlier forecasts and what came of them."""
    return payments.spending_forecast(labelled_lines(spark, folder))
