"""Budget jobs against reference SQL, on the shipped tables."""

import os

import pytest

from fintally.operators import budget_sql
from fintally.plans import budget_reports as q
from tests.support import assert_same_rows, duck

CASES = [
    (q.clean_expense_amounts, budget_sql.CLEAN_EXPENSE_AMOUNTS),
    (q.exclude_income_entries, budget_sql.EXCLUDE_INCOME_ENTRIES),
    (q.detect_expenses, budget_sql.DETECT_EXPENSES),
    (q.budget_summary, budget_sql.BUDGET_SUMMARY),
    (q.overspending_sheets, budget_sql.OVERSPENDING_SHEETS),
    (q.extreme_categories, budget_sql.EXTREME_CATEGORIES),
    (q.category_share, budget_sql.CATEGORY_SHARE),
    (q.current_spend, budget_sql.CURRENT_SPEND),
    (q.budget_targets, budget_sql.BUDGET_TARGETS),
    (q.budget_plan, budget_sql.BUDGET_PLAN),
    (q.budget_advice, budget_sql.BUDGET_ADVICE),
    (q.reconcile_plan, budget_sql.RECONCILE_PLAN),
    (q.account_month_budget_plan, budget_sql.ACCOUNT_MONTH_BUDGET_PLAN),
    (q.budget_planner_report, budget_sql.BUDGET_PLANNER_REPORT),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, scale, query, sql):
    folder = os.path.join(data_root, scale)
    assert_same_rows(query(spark, folder), duck(folder), sql)
