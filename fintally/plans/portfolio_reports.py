"""Portfolio queries over a folder of tables (holdings)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fintally.operators import portfolio
from fintally.sources.tables import HOLDINGS, read_table


def _latest(spark: SparkSession, folder: str) -> DataFrame:
    return portfolio.latest_holdings(read_table(spark, folder, HOLDINGS))


def latest_holdings(spark: SparkSession, folder: str) -> DataFrame:
    return _latest(spark, folder)


def lot_profit_loss(spark: SparkSession, folder: str) -> DataFrame:
    return portfolio.lot_profit_loss(_latest(spark, folder))


def portfolio_summary(spark: SparkSession, folder: str) -> DataFrame:
    return portfolio.portfolio_summary(_latest(spark, folder))


def best_worst_lots(spark: SparkSession, folder: str) -> DataFrame:
    return portfolio.best_worst_lots(portfolio.lot_profit_loss(_latest(spark, folder)))


def allocation_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return portfolio.allocation(_latest(spark, folder))


def profit_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return portfolio.profit_ranking(portfolio.lot_profit_loss(_latest(spark, folder)))


def holdings_by_asset(spark: SparkSession, folder: str) -> DataFrame:
    return portfolio.holdings_by_asset(_latest(spark, folder))


def portfolio_value_history(spark: SparkSession, folder: str) -> DataFrame:
    return portfolio.value_history(read_table(spark, folder, HOLDINGS))


def annualized_portfolio_return(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly rate of return of every account's portfolio, by when its lots were bought."""
    return portfolio.annualized_return(_latest(spark, folder))


def portfolio_analyzer_report(spark: SparkSession, folder: str) -> DataFrame:
    """Totals, net return and best and worst lots per account, from the latest valuations."""
    latest = _latest(spark, folder)
    summary = portfolio.portfolio_summary(latest)
    extremes = portfolio.best_worst_lots(portfolio.lot_profit_loss(latest))
    return summary.join(extremes, "account_id").select(
        "account_id", "lots", "total_invested", "total_value", "net_profit", "net_profit_pct",
        "best_asset", "best_pct", "worst_asset", "worst_pct")
