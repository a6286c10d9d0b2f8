"""Portfolio reports against reference SQL, on the shipped tables."""

import os

import pytest

from fintally.operators import portfolio_sql
from fintally.plans import portfolio_reports as q
from tests.support import assert_same_rows, duck

CASES = [
    (q.latest_holdings, portfolio_sql.LATEST_HOLDINGS),
    (q.lot_profit_loss, portfolio_sql.LOT_PROFIT_LOSS),
    (q.portfolio_summary, portfolio_sql.PORTFOLIO_SUMMARY),
    (q.best_worst_lots, portfolio_sql.BEST_WORST_LOTS),
    (q.allocation_by_category, portfolio_sql.ALLOCATION_BY_CATEGORY),
    (q.profit_ranking, portfolio_sql.PROFIT_RANKING),
    (q.holdings_by_asset, portfolio_sql.HOLDINGS_BY_ASSET),
    (q.portfolio_value_history, portfolio_sql.PORTFOLIO_VALUE_HISTORY),
    (q.portfolio_analyzer_report, portfolio_sql.PORTFOLIO_ANALYZER_REPORT),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, scale, query, sql):
    folder = os.path.join(data_root, scale)
    assert_same_rows(query(spark, folder), duck(folder), sql)
