"""Reports that follow or compare accounts, against reference SQL and by their laws."""

import datetime as dt
import os
from collections import defaultdict
from decimal import Decimal
from itertools import count

import pytest
from pyspark.sql import functions as F

from fintally.operators import accounts_sql, budget, payments, portfolio
from fintally.operators.windows import exact_median
from fintally.plans import account_reports as q
from fintally.plans import portfolio_reports
from tests.support import assert_same_rows, duck

CASES = [
    (q.monthly_net_worth, accounts_sql.MONTHLY_NET_WORTH),
    (q.missing_statement_periods, accounts_sql.MISSING_STATEMENT_PERIODS),
    (q.unusual_payments, accounts_sql.UNUSUAL_PAYMENTS),
    (q.peer_spending_comparison, accounts_sql.PEER_COMPARISON),
]
LOT = "lot_id long, account_id long, asset_name string, category string, amount_invested decimal(18,2), " \
      "current_value decimal(18,2), date_invested date, risk_level string, valued_at timestamp_ntz"


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, scale, query, sql):
    folder = os.path.join(data_root, scale)
    assert_same_rows(query(spark, folder), duck(folder), sql, places=6)


def test_median_of_repeated_values(spark):
    rows = spark.createDataFrame([(1, Decimal(1), 1), (1, Decimal(3), 2), (1, Decimal(9), 3), (2, Decimal(5), 7)],
                                 "g int, v decimal(9,2), n long")
    assert {(r.g, float(r.median), r.rows) for r in exact_median(rows, ["g"], "v", "n").collect()} == {(1, 6.0, 6), (2, 5.0, 7)}


def _grown(flows, rate):
    return sum(float(cost) * (1 + rate) ** (days / 365) for days, cost in flows)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_costs_grow_to_their_worth_at_the_yearly_return(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    lots = defaultdict(list)
    for lot in portfolio_reports.latest_holdings(spark, folder).collect():
        lots[lot.account_id].append(lot)
    rows = portfolio_reports.annualized_portfolio_return(spark, folder).collect()
    assert {r.account_id for r in rows} == set(lots)
    for row in rows:
        assert row.as_of == max(x.valued_at for x in lots[row.account_id]).date()
        counted = [x for x in lots[row.account_id] if x.amount_invested and x.amount_invested > 0 and x.current_value is not None
                   and x.current_value >= 0 and x.date_invested and x.date_invested < row.as_of]
        worth = float(sum(x.current_value for x in counted))
        assert row.lots == len(counted) and (row.annual_return_pct is None) == (worth == 0)
        if worth:
            grown = _grown([((row.as_of - x.date_invested).days, x.amount_invested) for x in counted], row.annual_return_pct / 100)
            assert grown == pytest.approx(worth, rel=1e-9)


def test_extreme_yearly_returns(spark):
    now, ids = dt.datetime(2024, 1, 1, 12), count(1)

    def lot(account, cost, value, days):
        return (next(ids), account, "A", None, Decimal(cost), Decimal(value), now.date() - dt.timedelta(days), None, now)

    rows = [lot(1, 100, 121, 730), lot(2, 100, 0, 50), lot(3, 1, 10**9, 1), lot(4, 100, 90, 0),
            lot(5, 1, 3, 1), lot(5, 10**6, 10**6, 7300), lot(6, 10**6, 1, 9000), lot(6, 10, 1, 1)]
    found = {r.account_id: r for r in portfolio.annualized_return(spark.createDataFrame(rows, LOT)).collect()}
    assert found[1].annual_return_pct == pytest.approx(10, rel=1e-12)
    assert [found[k].annual_return_pct for k in (2, 3, 4)] == [None] * 3 and found[4].lots == 0
    assert _grown([(1, 1), (7300, 10**6)], found[5].annual_return_pct / 100) == pytest.approx(10**6 + 3, rel=1e-9)
    # The rate lies so close to -100% that the percentage as a double is all there is to compare.
    assert -100 <= found[6].annual_return_pct < -40


def test_forecasts_use_only_earlier_months_and_beat_the_last_one(spark, data_root):
    lines = q.labelled_lines(spark, os.path.join(data_root, "sf0.001")).select(
        "line_id", "account_id", "txn_ts", "amount", "amount_abs", "direction", "keyword_category").persist()
    rows = {(r.account_id, r.keyword_category, r.month_start): r for r in payments.spending_forecast(lines).collect()}
    before = payments.spending_forecast(lines.filter("txn_ts < '2023-05-01'")).collect()
    assert before and all(rows[r.account_id, r.keyword_category, r.month_start].forecast == r.forecast for r in before
                          if (r.account_id, r.keyword_category, r.month_start) in rows)
    months = defaultdict(list)
    for (account, category, month), r in sorted(rows.items()):
        months[account, category].append(r)
    ours = last = 0.0
    for series in months.values():
        for earlier, r in zip(series, series[1:]):
            if r.actual is not None:
                ours += abs(r.forecast - float(r.actual))
                last += abs(float(earlier.actual) - float(r.actual))
    lines.unpersist()
    assert ours < last


def test_budget_by_predicted_category(spark):
    # Upload 1 has negative amounts; upload 2 has none but names the direction; upload 3 has neither.
    scored = spark.createDataFrame(
        [(1, 7, "2024-01-05", "food", -30.0, None, False), (1, 7, "2024-01-06", "salary", 500.0, None, False),
         (2, 7, "2024-01-31", "travel", 10.0, "Expense", True), (2, 7, "2024-01-07", "food", 99.0, "Income", True),
         (3, 7, "2024-02-01", "food", 5.0, None, False), (3, 7, "2024-02-02", "salary", 400.0, None, False), (1, 8, "2024-01-01", "food", -1.0, None, False)],
        "upload_id long, account_id long, day string, predicted_category string, money double, direction string, has_direction_field boolean")
    scored = scored.withColumn("txn_ts", F.col("day").cast("timestamp_ntz")).withColumn("amount", F.col("money").cast("decimal(18,4)"))
    accounts = spark.createDataFrame([(7, Decimal(100), 0.2), (8, None, None)], "account_id long, monthly_income decimal(18,2), savings_rate double")
    plan = budget.predicted_category_plan(scored.withColumn("category", F.lit("typed")), budget.budget_targets(accounts)).collect()
    assert {(str(r.month_start), r.predicted_category, r.current_spend, r.recommended_spend) for r in plan} == {
        ("2024-01-01", "food", 30.0, 60.0), ("2024-01-01", "travel", 10.0, 20.0), ("2024-02-01", "food", 5.0, 80.0)}
