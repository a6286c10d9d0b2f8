"""What an account usually pays, and what stands out.

Inputs are labelled lines (see ``statements.with_keyword_category``). A payment is a line with a negative signed
amount. Equal amounts are counted before the first shuffle, and medians are exact however
busy an account is; see ``windows.exact_median``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fintally.operators.spending import month_start, signed_amount
from fintally.operators.windows import exact_median
from fintally.session import reliable_checkpoint

UNUSUAL_FACTOR = 10
LEAST_PAYMENTS = 10
#: Decimals kept of a share while medians are taken; a double has no more.
SHARE_TYPE = "decimal(20,17)"


def payments(lines: DataFrame) -> DataFrame:
    """The lines that take money from the account."""
    return lines.filter(signed_amount(F.col("direction"), F.col("amount"), F.col("amount_abs")) < 0)


def unusual_payments(lines: DataFrame, factor: int = UNUSUAL_FACTOR, least_payments: int = LEAST_PAYMENTS) -> DataFrame:
    """Payments far above what the account usually pays in their category, such as typing errors and fraud.

    The usual amount is the median of the account's payments in the category, and the usual deviation is the median distance from
    it. A payment stands out if it lies more than ``factor`` deviations above. Groups of fewer than ``least_payments`` are left out.
    """
    by = ["account_id", "keyword_category"]
    paid = reliable_checkpoint(payments(lines).select("line_id", *by, "amount_abs"))
    amounts = paid.groupBy(*by, "amount_abs").agg(F.count(F.lit(1)).alias("n"))
    usual = reliable_checkpoint(exact_median(amounts, by, "amount_abs", "n").filter(F.col("rows") >= least_payments)
                                .withColumnRenamed("median", "usual"))
    distances = (amounts.join(usual, by).groupBy(*by, F.abs(F.col("amount_abs") - F.col("usual")).alias("distance"))
                 .agg(F.sum("n").alias("n")))
    limits = usual.join(exact_median(distances, by, "distance", "n").drop("rows"), by)
    above = F.col("amount_abs") - F.col("usual") > F.lit(factor).cast("decimal(9,0)") * F.col("median")
    return paid.join(limits, by).filter(above).select(
        "line_id", *by, "amount_abs", F.col("usual").cast("double").alias("usual_amount"),
        F.col("median").cast("double").alias("usual_deviation"))


def peer_comparison(lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """The share of its spending that each account gives to a category, beside the median of its segment.

    Each account has a row for every category that anyone in its segment pays for. Shares don't depend on the currency.
    """
    spent = payments(lines).groupBy("account_id", "keyword_category").agg(F.sum("amount_abs").alias("spent"))
    total = F.sum("spent").over(Window.partitionBy("account_id"))
    shares = reliable_checkpoint(spent.withColumn("share", F.lit(100.0) * F.col("spent").cast("double") / total.cast("double"))
                                 .join(accounts.select("account_id", "segment"), "account_id").drop("spent"))
    peers = shares.select("account_id", "segment").distinct()
    # One row a segment and category; both are short lists.
    kinds = shares.groupBy("segment", "keyword_category").agg(F.count(F.lit(1)).alias("payers"))
    sizes = peers.groupBy("segment").agg(F.count(F.lit(1)).alias("peers"))
    kinds = kinds.join(sizes, kinds.segment.eqNullSafe(sizes.segment)).drop(sizes.segment)
    by = ["segment", "keyword_category"]
    zeros = kinds.select(*by, F.lit(0).cast(SHARE_TYPE).alias("value"), (F.col("peers") - F.col("payers")).alias("n")).filter("n > 0")
    values = shares.select(*by, F.col("share").cast(SHARE_TYPE).alias("value"), F.lit(1).cast("long").alias("n")).unionByName(zeros)
    values = values.groupBy(*by, "value").agg(F.sum("n").alias("n"))
    typical = exact_median(values, by, "value", "n").select(*by, F.col("median").cast("double").alias("segment_median_pct"))
    rows = peers.join(typical.join(kinds.drop("payers"), by), "segment")
    return rows.join(shares.drop("segment"), ["account_id", "keyword_category"], "left").select(
        "account_id", "segment", "keyword_category", F.coalesce("share", F.lit(0.0)).alias("share_pct"), "segment_median_pct", "peers")


def spending_forecast(lines: DataFrame, weight: float = 0.3) -> DataFrame:
    """What each account will spend per category in its next month, and what earlier forecasts came to.

    The forecast is a moving average: each month with a statement moves it by ``weight`` towards what was spent, and the first ones are
    averaged evenly. Months without a statement are skipped. An account has a row for each known month and the one after, and each category
    that it spent in before.
    """
    month = month_start(F.col("txn_ts")).alias("month_start")
    months = lines.groupBy("account_id", month).agg(F.lit(1).alias("known"))
    spent = payments(lines).groupBy("account_id", "keyword_category", month).agg(F.sum("amount_abs").alias("spent"))
    spent, months = reliable_checkpoint(spent), reliable_checkpoint(months)
    # A list of months for each account, no longer than the calendar, and the months of each of its categories.
    calendar = months.groupBy("account_id").agg(F.array_sort(F.collect_list("month_start")).alias("months"))
    category = spent.groupBy("account_id", "keyword_category").agg(
        F.map_from_entries(F.collect_list(F.struct("month_start", "spent"))).alias("spent"), F.min("month_start").alias("first"))
    rows = category.join(calendar, "account_id").withColumn("months", F.expr("filter(months, m -> m >= first)"))
    amounts = F.transform("months", lambda m: F.coalesce(F.try_element_at("spent", m), F.lit(0).cast("decimal(28,4)")))

    def add(done, amount):
        n, last = F.size(done), F.coalesce(F.try_element_at(done, F.lit(-1)), F.lit(0.0))
        share = F.greatest(F.lit(weight), F.lit(1.0) / (n + 1))
        return F.concat(done, F.array(last + share * (amount.cast("double") - last)))

    rows = rows.withColumn("amounts", amounts).withColumn(
        "forecasts", F.aggregate("amounts", F.array().cast("array<double>"), add))
    after = F.add_months(F.element_at("months", -1), 1)
    return rows.select("account_id", "keyword_category", "amounts", F.concat("months", F.array(after)).alias("months"),
                       F.posexplode("forecasts").alias("at", "forecast")).select(
        "account_id", F.get("months", F.col("at") + 1).alias("month_start"), "keyword_category", "forecast",
        F.get("amounts", F.col("at") + 1).cast("decimal(28,4)").alias("actual"))
