"""Portfolio analytics over lot valuations.

A lot is one purchase of an asset; it is valued many times and its latest
valuation (greatest ``valued_at``) is the current state. Assets are never
merged across case or padding variants: names are taken as typed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fintally.functions.numbers import percent_of, round_half_even
from fintally.operators.windows import latest_per_key, row_numbers

LOT_COLUMNS = ("lot_id", "account_id", "asset_name", "category", "amount_invested",
               "current_value", "date_invested", "risk_level", "valued_at")
REQUIRED_LOT_COLUMNS = ("asset_name", "category", "amount_invested", "current_value", "date_invested")
MONEY_TOTAL = "decimal(28,2)"
#: Steps of the search for a yearly return. It settles after some ten; purchases of one day and many years at once take more.
ROOT_STEPS = 60


def require_lot_columns(df: DataFrame) -> None:
    """Reject a portfolio lacking any of the five lot columns, naming the missing ones."""
    missing = [c for c in REQUIRED_LOT_COLUMNS if c not in df.columns]
    if missing:
        raise ValueError(f"portfolio lacks required column(s): {', '.join(missing)}")


def latest_holdings(holdings: DataFrame) -> DataFrame:
    """One row per lot: its latest valuation, all columns unchanged; repeats count once."""
    require_lot_columns(holdings)
    return latest_per_key(holdings, ["lot_id"], "valued_at").select(*LOT_COLUMNS)


def lot_profit_loss(latest: DataFrame, places: int | None = None) -> DataFrame:
    """Profit and percentage return per lot; a zero-cost lot has no return.

    With ``places`` both are rounded (half up for the decimal profit, half to
    even for the double return), as in a report that shows cents.
    """
    profit = F.col("current_value") - F.col("amount_invested")
    invested = F.col("amount_invested")
    pct = F.when(invested != 0, percent_of(F.col("profit_loss"), invested))
    if places is not None:
        profit = F.round(profit, places)
        pct = round_half_even(pct, places)
    return (latest.withColumn("profit_loss", profit)
            .select("lot_id", "account_id", "asset_name", "category", "amount_invested",
                    "current_value", "profit_loss", pct.alias("profit_loss_pct")))


def _money_sum(c: str) -> Column:
    return F.coalesce(F.sum(c), F.lit(0).cast(MONEY_TOTAL))


def portfolio_summary(latest: DataFrame, by: Sequence[str] = ("account_id",)) -> DataFrame:
    """Lots, total cost, total value, net profit and net return per account."""
    totals = latest.groupBy(*by).agg(
        F.count(F.lit(1)).alias("lots"),
        _money_sum("amount_invested").alias("total_invested"),
        _money_sum("current_value").alias("total_value"))
    net = F.col("total_value") - F.col("total_invested")
    pct = F.when(F.col("total_invested") > 0, percent_of(F.col("net_profit"), F.col("total_invested"))) \
           .otherwise(F.lit(0.0))
    return totals.withColumn("net_profit", net).withColumn("net_profit_pct", pct)


def best_worst_lots(profit: DataFrame, by: Sequence[str] = ("account_id",)) -> DataFrame:
    """The lots with the highest and lowest return per account, ties to the lowest lot_id.

    Lots without a return are skipped; an account with none gets nulls.
    """
    pct = F.col("profit_loss_pct")
    lot = F.struct("lot_id", "asset_name", "profit_loss_pct")
    best = F.max_by(lot, F.when(pct.isNotNull(), F.struct(pct.alias("p"), (-F.col("lot_id")).alias("l"))))
    worst = F.min_by(lot, F.when(pct.isNotNull(), F.struct(pct.alias("p"), F.col("lot_id").alias("l"))))
    return profit.groupBy(*by).agg(best.alias("_b"), worst.alias("_w")).select(
        *by,
        F.col("_b.lot_id").alias("best_lot_id"), F.col("_b.asset_name").alias("best_asset"),
        F.col("_b.profit_loss_pct").alias("best_pct"),
        F.col("_w.lot_id").alias("worst_lot_id"), F.col("_w.asset_name").alias("worst_asset"),
        F.col("_w.profit_loss_pct").alias("worst_pct"))


def allocation(latest: DataFrame, by: Sequence[str] = ("account_id",)) -> DataFrame:
    """Current value per non-null category and its share of the account's value."""
    per_cat = latest.filter(F.col("category").isNotNull()).groupBy(*by, "category") \
                    .agg(_money_sum("current_value").alias("value"))
    total = F.sum("value").over(Window.partitionBy(*by))
    return per_cat.withColumn("share_pct", percent_of(F.col("value"), total))


def profit_ranking(profit: DataFrame, by: Sequence[str] = ("account_id",)) -> DataFrame:
    """Rank of each lot within its account by profit ascending (biggest loss first), nulls last.

    An account with very many lots is spread over many tasks; see ``windows.row_numbers``.
    """
    order = [F.col("profit_loss").asc_nulls_last(), F.col("lot_id").asc()]
    ranked = row_numbers(profit, by, order, "rank")
    return ranked.select("lot_id", *by, "asset_name", "profit_loss", F.col("rank").cast("int").alias("rank"))


def holdings_by_asset(latest: DataFrame, by: Sequence[str] = ("account_id",)) -> DataFrame:
    """Position per account and asset name as typed: lots, cost, value and profit."""
    totals = latest.groupBy(*by, "asset_name").agg(
        F.count(F.lit(1)).alias("lots"),
        _money_sum("amount_invested").alias("total_invested"),
        _money_sum("current_value").alias("total_value"))
    return totals.withColumn("net_profit", F.col("total_value") - F.col("total_invested"))


def growth_rate(flows: Column, worth: Column) -> Column:
    """The yearly rate at which costs grow to ``worth``: the root of sum(cost * (1 + rate)^years) = worth.

    ``flows`` is an array of ``years`` (above 0) and ``cost`` (above 0). With x = log(1 + rate), the
    logarithm of the sum is convex and rises with x. So Newton's steps from a point that is too high go down to the
    root and never past it. Null when ``worth`` is 0 or the rate exceeds the range of a double.
    """
    years = F.transform(flows, lambda f: f["years"])
    growth = F.log(worth / F.aggregate(flows, F.lit(0.0), lambda total, f: total + f["cost"]))
    start = F.greatest(growth / F.array_min(years), growth / F.array_max(years))
    first = F.struct(start.alias("x"), F.array_min(years).alias("least"), F.array_max(years).alias("most"))

    def step(at: Column, _: Column) -> Column:
        x = at["x"]
        largest = F.greatest(x * at["least"], x * at["most"])  # taken out of the powers, which could overflow
        nothing = F.struct(F.lit(0.0).alias("sum"), F.lit(0.0).alias("slope"))

        def add(total: Column, f: Column) -> Column:
            part = f["cost"] / worth * F.exp(x * f["years"] - largest)
            return F.struct((total["sum"] + part).alias("sum"), (total["slope"] + part * f["years"]).alias("slope"))

        lower = F.aggregate(flows, nothing, add, lambda t: x - (F.log(t["sum"]) + largest) * t["sum"] / t["slope"])
        return F.struct(lower.alias("x"), at["least"].alias("least"), at["most"].alias("most"))

    rate = F.aggregate(F.sequence(F.lit(1), F.lit(ROOT_STEPS)), first, step, lambda at: F.expm1(at["x"]))
    return F.when((worth > 0) & (F.abs(rate) < F.lit(float("inf"))), rate)


def annualized_return(latest: DataFrame) -> DataFrame:
    """Each account's yearly rate of return, with every lot's cost growing from the day it was bought.

    Counts lots with a cost, a value and a purchase day before the account's last valuation. Lots bought on one day are
    added up first, so an account's list is no longer than the calendar. An account without such lots, or that lost all, has no rate.
    """
    accounts = latest.groupBy("account_id").agg(F.to_date(F.max("valued_at")).alias("as_of"))
    days = F.date_diff("as_of", "date_invested")
    flows = (latest.join(accounts, "account_id").filter((F.col("amount_invested") > 0) & (F.col("current_value") >= 0) & (days > 0))
             .groupBy("account_id", (days / 365).alias("years")).agg(
                 F.sum("amount_invested").cast("double").alias("cost"), F.sum("current_value").alias("worth"), F.count(F.lit(1)).alias("lots"))
             .groupBy("account_id").agg(F.array_sort(F.collect_list(F.struct("years", "cost"))).alias("flows"),
                                        F.sum("worth").cast("double").alias("worth"), F.sum("lots").alias("lots")))
    percent = F.lit(100.0) * growth_rate(F.col("flows"), F.col("worth"))
    return accounts.join(flows, "account_id", "left").select(
        "account_id", "as_of", F.coalesce("lots", F.lit(0).cast("long")).alias("lots"),
        F.when(percent < F.lit(float("inf")), percent).alias("annual_return_pct"))


def month(ts: Column) -> Column:
    """First day of the timestamp's calendar month."""
    return F.trunc(F.to_date(ts), "month")


def value_changes(holdings: DataFrame) -> DataFrame:
    """``account_id, month, dv, dl``: by how much the value and the number of known lots change in each month.

    Each valuation is the lot's state from its month up to (not including)
    the month of the lot's next valuation. That becomes a +value/-value
    change at those two months.
    """
    w = Window.partitionBy("lot_id").orderBy("valued_at")
    rows = holdings.select(
        "account_id", "valued_at",
        F.coalesce(F.col("current_value"), F.lit(0).cast("decimal(18,2)")).alias("v"),
        F.lead("valued_at").over(w).alias("next_at"))
    starts = rows.select("account_id", month(F.col("valued_at")).alias("month"),
                         F.col("v").alias("dv"), F.lit(1).alias("dl"))
    ends = rows.filter(F.col("next_at").isNotNull()).select(
        "account_id", month(F.col("next_at")).alias("month"), (-F.col("v")).alias("dv"), F.lit(-1).alias("dl"))
    return starts.unionByName(ends).groupBy("account_id", "month").agg(
        F.sum("dv").alias("dv"), F.sum("dl").alias("dl"))


def value_history(holdings: DataFrame) -> DataFrame:
    """Month-end portfolio value per account from each lot's latest valuation known by then.

    Changes are accumulated over a gap-free month sequence. The work per account is
    bounded by its number of months, not its number of lots.
    """
    changes = value_changes(holdings)
    spans = holdings.groupBy("account_id").agg(
        month(F.min("valued_at")).alias("first"), month(F.max("valued_at")).alias("last"))
    months = spans.select("account_id", F.explode(
        F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    acc = Window.partitionBy("account_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    filled = months.join(changes, ["account_id", "month"], "left")
    return filled.select(
        "account_id", F.last_day("month").alias("month_end"),
        F.coalesce(F.sum("dl").over(acc), F.lit(0)).cast("bigint").alias("lots"),
        F.coalesce(F.sum("dv").over(acc), F.lit(0)).cast(MONEY_TOTAL).alias("value"))
