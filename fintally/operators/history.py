"""An account's history over time: what it is worth month by month, and which days no statement covers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fintally.operators.portfolio import MONEY_TOTAL, value_changes
from fintally.operators.spending import TOTAL_TYPE, month_start, signed_amount


def monthly_net_worth(lines: DataFrame, holdings: DataFrame) -> DataFrame:
    """Bank balance and portfolio value of each account at every month end, from its first activity to its last.

    Lines and valuations both become changes per account and month before they meet, so a busy account sends one row for each
    month. Months without activity repeat the one before; an account may have only lines or only lots.
    """
    signed = signed_amount(F.col("direction"), F.col("amount"), F.col("amount_abs"))
    cash = lines.groupBy("account_id", month_start(F.col("txn_ts")).alias("month")).agg(F.sum(signed).alias("cash"))
    worth = value_changes(holdings).select("account_id", "month", F.col("dv").alias("worth"))
    changes = cash.unionByName(worth, allowMissingColumns=True).groupBy("account_id", "month").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("cash", "worth")])
    order = Window.partitionBy("account_id").orderBy("month")
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    # A state holds until the month before the next change.
    until = F.coalesce(F.add_months(F.lead("month").over(order), -1), F.col("month"))
    states = changes.select("account_id", "month", until.alias("until"), F.sum("cash").over(upto).cast(TOTAL_TYPE).alias("cash_balance"),
                            F.sum("worth").over(upto).cast(MONEY_TOTAL).alias("portfolio_value"))
    months = F.explode(F.sequence("month", "until", F.expr("INTERVAL 1 MONTH"))).alias("month")
    return states.select("account_id", months, "cash_balance", "portfolio_value").select(
        "account_id", F.last_day("month").alias("month_end"), "cash_balance", "portfolio_value",
        (F.col("cash_balance") + F.col("portfolio_value")).cast("decimal(29,4)").alias("net_worth"))


def missing_periods(lines: DataFrame) -> DataFrame:
    """Runs of days between an account's first and last statement that none of its files covers.

    A file covers all days from its first transaction to its last. Of the files that start on one day only the longest counts, so an
    account has at most one row for each day of the calendar, however many files it has.
    """
    files = lines.groupBy("account_id", "upload_id").agg(
        F.to_date(F.min("txn_ts")).alias("first"), F.to_date(F.max("txn_ts")).alias("last"))
    covered = files.groupBy("account_id", "first").agg(F.max("last").alias("last"))
    order = Window.partitionBy("account_id").orderBy("first")
    gaps = covered.select("account_id", F.date_add(F.max("last").over(order), 1).alias("first_day"),
                          F.date_sub(F.lead("first").over(order), 1).alias("last_day"))
    return gaps.filter("first_day <= last_day").withColumn("days", F.date_diff("last_day", "first_day") + 1)
