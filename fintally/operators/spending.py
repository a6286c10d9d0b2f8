"""Spending reports over normalised statement lines.

Inputs are normalised lines (see ``statements.normalize``) carrying
``merchant`` and ``keyword_category`` where a report needs them. Every
report groups by ``by`` (default: per account); aggregates combine map-side,
so an account with a large share of all lines does not overload one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fintally.functions.text import clean_text
from fintally.operators.windows import running_sum

BY_ACCOUNT = ("account_id",)
TOTAL_TYPE = "decimal(28,4)"


def _zero() -> Column:
    return F.lit(0).cast(TOTAL_TYPE)


def month_start(ts: Column) -> Column:
    """First day of the timestamp's calendar month, as a date."""
    return F.trunc(F.to_date(ts), "month")


def spend_by(df: DataFrame, keys: Sequence[str], by: Sequence[str] = BY_ACCOUNT) -> DataFrame:
    """Total absolute amount and line count per ``by`` and ``keys``; credits count too."""
    return df.groupBy(*by, *keys).agg(
        F.sum("amount_abs").alias("total_abs"), F.count(F.lit(1)).alias("lines"))


def spend_by_category(df: DataFrame, by: Sequence[str] = BY_ACCOUNT,
                      category: str = "keyword_category") -> DataFrame:
    return spend_by(df, [category], by)


def monthly_spend_trend(df: DataFrame, by: Sequence[str] = BY_ACCOUNT) -> DataFrame:
    return spend_by(df.withColumn("month_start", month_start(F.col("txn_ts"))), ["month_start"], by)


def spend_by_merchant(df: DataFrame, by: Sequence[str] = BY_ACCOUNT) -> DataFrame:
    return spend_by(df, ["merchant"], by)


def merchant_variants(df: DataFrame, by: Sequence[str] = BY_ACCOUNT) -> DataFrame:
    """Each merchant's canonical spelling within its account, and the lines of all its spellings.

    Merchants that differ only in case are one; its most frequent spelling
    stands for all, ties going to the first in code-point order.
    """
    counts = df.groupBy(*by, "merchant").agg(F.count(F.lit(1)).alias("lines"))
    same = Window.partitionBy(*by, F.lower("merchant"))
    return counts.select(
        *by, "merchant",
        F.first("merchant").over(same.orderBy(F.desc("lines"), F.asc("merchant"))).alias("canonical_merchant"),
        "lines", F.sum("lines").over(same).alias("canonical_lines"))


def category_drift(scored: DataFrame, accounts: DataFrame) -> DataFrame:
    """Monthly share of lines whose predicted category is not their keyword label, per account segment.

    Lines of accounts that are not in ``accounts`` form a null segment.
    """
    months = scored.groupBy("account_id", month_start(F.col("txn_ts")).alias("month_start")).agg(
        F.count(F.lit(1)).alias("_lines"),
        F.count(F.when(~F.col("predicted_category").eqNullSafe(F.col("keyword_category")), 1)).alias("_differing"))
    return (months.join(accounts.select("account_id", "segment"), "account_id", "left")
            .groupBy("segment", "month_start").agg(F.sum("_lines").alias("lines"), F.sum("_differing").alias("differing"))
            .withColumn("differing_share", F.col("differing") / F.col("lines")))


def recurring_payments(df: DataFrame, by: Sequence[str] = BY_ACCOUNT, least_months: int = 3) -> DataFrame:
    """Merchants paid in ``least_months`` or more consecutive months, such as subscriptions.

    One row per unbroken run of months, with the median payment. Spellings of a merchant that differ
    in case count together. Equal amounts of a month are counted before the
    shuffle, so a very busy account sends few rows.
    """
    month = F.col("month_start")
    amounts = df.filter(F.col("merchant") != "").groupBy(
        *by, "merchant", F.lower("merchant").alias("_key"), month_start(F.col("txn_ts")).alias("month_start"),
        (F.col("amount") < 0).alias("_paid"), "amount_abs").agg(F.count(F.lit(1)).alias("_n"))
    same = Window.partitionBy(*by, "_key")
    spelled = amounts.repartition(*by, "_key").withColumn(
        "_lines", F.sum("_n").over(Window.partitionBy(*by, "_key", "merchant")))
    # Months of one run have the same distance between their number and their rank.
    runs = (spelled.withColumn("merchant", F.first("merchant").over(same.orderBy(F.desc("_lines"), F.asc("merchant"))))
            .filter("_paid")
            .withColumn("_run", F.year(month) * 12 + F.month(month) - F.dense_rank().over(same.orderBy("month_start"))))
    return runs.groupBy(*by, "_key", "merchant", "_run").agg(
        F.min("month_start").alias("first_month"), F.max("month_start").alias("last_month"),
        F.count_distinct("month_start").cast("int").alias("months"), F.sum("_n").alias("payments"),
        # Amounts have four decimals; rounding removes what interpolating between two doubles adds.
        F.round(F.percentile("amount_abs", 0.5, F.col("_n")).cast("double"), 6).alias("typical_amount")
    ).filter(F.col("months") >= least_months).drop("_key", "_run")


def cash_flow_totals(df: DataFrame, by: Sequence[str] = BY_ACCOUNT) -> DataFrame:
    """Spending (absolute sum of negative lines) and income (sum of positive lines)."""
    return df.groupBy(*by).agg(
        F.coalesce(F.sum(F.when(F.col("amount") < 0, F.col("amount_abs"))), _zero()).alias("total_spent"),
        F.coalesce(F.sum(F.when(F.col("amount") > 0, F.col("amount"))), _zero()).alias("total_income"))


def monthly_category_spend(df: DataFrame, by: Sequence[str] = BY_ACCOUNT) -> DataFrame:
    """Month-by-category grid split into debits and credits."""
    return (df.withColumn("month_start", month_start(F.col("txn_ts")))
            .groupBy(*by, "month_start", "keyword_category").agg(
                F.sum("amount_abs").alias("total_abs"),
                F.coalesce(F.sum(F.when(F.col("amount") < 0, F.col("amount_abs"))), _zero()).alias("debit_total"),
                F.coalesce(F.sum(F.when(F.col("amount") > 0, F.col("amount"))), _zero()).alias("credit_total"),
                F.count(F.lit(1)).alias("lines")))


def ranked(totals: DataFrame, name: str, k: int, by: Sequence[str] = BY_ACCOUNT) -> DataFrame:
    """Groups ranked by ``total_abs`` descending, ties by ``name`` ascending; ranks 1..k kept.

    Input is already aggregated; the rank filter becomes a group limit that
    also trims rows before the shuffle.
    """
    w = Window.partitionBy(*by).orderBy(F.col("total_abs").desc(), F.col(name).asc())
    return totals.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)


def top_merchants(df: DataFrame, k: int = 15, by: Sequence[str] = BY_ACCOUNT) -> DataFrame:
    return ranked(spend_by_merchant(df, by), "merchant", k, by).select(*by, "rank", "merchant", "total_abs")


def top_merchant(df: DataFrame, by: Sequence[str] = BY_ACCOUNT) -> DataFrame:
    return top_merchants(df, 1, by).select(*by, "merchant", "total_abs")


def top_categories(df: DataFrame, k: int = 3, by: Sequence[str] = BY_ACCOUNT,
                   category: str = "keyword_category") -> DataFrame:
    """The ``k`` largest categories per group as a ``', '``-separated list in rank order."""
    top = ranked(spend_by_category(df, by, category), category, k, by)
    ordered = F.array_sort(F.collect_list(F.struct(F.col("rank"), F.col(category).alias("name"))))
    return top.groupBy(*by).agg(
        F.array_join(F.transform(ordered, lambda x: x["name"]), ", ").alias("top_categories"))


def biggest_transaction(df: DataFrame, by: Sequence[str] = BY_ACCOUNT) -> DataFrame:
    """The line with the largest ``amount_abs`` per group, ties to the lowest line_id."""
    best = F.max_by(
        F.struct("line_id", "description", "amount", "amount_abs"),
        F.struct(F.col("amount_abs"), (-F.col("line_id")).alias("neg_line_id")))
    return df.groupBy(*by).agg(best.alias("_b")).select(
        *by, "_b.line_id", "_b.description", "_b.amount", "_b.amount_abs")


def statement_insights(df: DataFrame, by: Sequence[str] = BY_ACCOUNT) -> DataFrame:
    """The summary card per account: cash flow, top categories, top merchant, biggest line."""
    flows = cash_flow_totals(df, by)
    cats = top_categories(df, 3, by)
    merch = top_merchant(df, by).withColumnRenamed("merchant", "top_merchant") \
                                .withColumnRenamed("total_abs", "top_merchant_total")
    big = biggest_transaction(df, by).select(
        *by, F.col("line_id").alias("biggest_line_id"),
        F.col("description").alias("biggest_description"),
        F.col("amount_abs").alias("biggest_amount_abs"))
    keys = list(by)
    return (flows.join(cats, keys, "left").join(merch, keys, "left").join(big, keys, "left")
            .select(*by, "total_spent", "total_income", "top_categories", "top_merchant",
                    "top_merchant_total", "biggest_line_id", "biggest_description", "biggest_amount_abs"))


def signed_amount(direction: Column, amount: Column, amount_abs: Column) -> Column:
    """Expenses negative and income positive, by a direction cell when there is one."""
    d = F.coalesce(clean_text(direction), F.lit(""))
    return (F.when(d.contains("exp"), -amount_abs)
            .when(d.contains("inc"), amount_abs)
            .otherwise(amount))


def running_balance(df: DataFrame, by: Sequence[str] = BY_ACCOUNT, opening: float | int = 0) -> DataFrame:
    """Balance after each line, in (txn_ts, line_id) order per group, from ``opening``.

    A very busy account is spread over many tasks; see ``windows.running_sum``.
    """
    signed = df.withColumn("signed_amount",
                           signed_amount(F.col("direction"), F.col("amount"), F.col("amount_abs")))
    out = running_sum(signed, by, [F.col("txn_ts"), F.col("line_id")], F.col("signed_amount"), "balance")
    balance = (F.col("balance") + F.lit(opening)) if opening else F.col("balance")
    return out.select(*[c for c in out.columns if c != "balance"], balance.cast(TOTAL_TYPE).alias("balance"))


def approx_distinct_merchants(df: DataFrame, by: Sequence[str] = BY_ACCOUNT, rsd: float = 0.01) -> DataFrame:
    """Estimated count of distinct non-empty merchants per group (HyperLogLog++)."""
    m = F.when(F.col("merchant") != "", F.col("merchant"))
    return df.groupBy(*by).agg(F.approx_count_distinct(m, rsd).cast("double").alias("distinct_merchants"))


def approx_amount_quantiles(df: DataFrame, keys: Sequence[str] = ("keyword_category",),
                            quantiles: Sequence[float] = (0.5, 0.9, 0.99),
                            accuracy: int = 10000) -> DataFrame:
    """Exact line counts and estimated quantiles of ``amount_abs`` per group."""
    q = F.percentile_approx("amount_abs", list(quantiles), accuracy)
    names = [f"p{int(round(p * 100))}" for p in quantiles]
    out = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("lines"), q.alias("_q"))
    return out.select(*keys, "lines", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def approx_top_merchants(df: DataFrame, k: int = 100, tracked: int = 10000) -> DataFrame:
    """The ``k`` most frequent non-empty merchants with estimated line counts (frequent-items sketch)."""
    sketch = F.expr(f"approx_top_k(merchant, {int(k)}, {int(tracked)})")
    return (df.filter(F.col("merchant") != "").agg(sketch.alias("_top"))
            .select(F.explode("_top").alias("_t"))
            .select(F.col("_t.item").alias("merchant"), F.col("_t.count").cast("double").alias("lines_estimate")))
