"""Budget queries over a folder of tables (expense_entries, accounts)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fintally.operators import budget
from fintally.sources.tables import ACCOUNTS, EXPENSE_ENTRIES, read_table


def _cleaned(spark: SparkSession, folder: str) -> DataFrame:
    return budget.clean_expense_amounts(read_table(spark, folder, EXPENSE_ENTRIES))


def _accounts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, ACCOUNTS)


def clean_expense_amounts(spark: SparkSession, folder: str) -> DataFrame:
    return _cleaned(spark, folder).select("entry_id", "sheet_id", "account_id", "category", "amount_text", "amount")


def exclude_income_entries(spark: SparkSession, folder: str) -> DataFrame:
    return budget.exclude_income(_cleaned(spark, folder)).select(
        "entry_id", "sheet_id", "account_id", "category", "amount")


def detect_expenses(spark: SparkSession, folder: str) -> DataFrame:
    return budget.detect_expenses(_cleaned(spark, folder)).select(
        "entry_id", "sheet_id", "category", "amount", "is_expense", "rule")


def budget_summary(spark: SparkSession, folder: str) -> DataFrame:
    return budget.budget_summary(_cleaned(spark, folder), _accounts(spark, folder))


def overspending_sheets(spark: SparkSession, folder: str) -> DataFrame:
    return budget.overspending_sheets(budget_summary(spark, folder))


def extreme_categories(spark: SparkSession, folder: str) -> DataFrame:
    cleaned = _cleaned(spark, folder)
    return budget.extreme_categories(budget.exclude_income(cleaned),
                                     budget.budget_summary(cleaned, _accounts(spark, folder)))


def category_share(spark: SparkSession, folder: str) -> DataFrame:
    return budget.category_share(budget.exclude_income(_cleaned(spark, folder)))


def current_spend(spark: SparkSession, folder: str) -> DataFrame:
    return budget.current_spend(budget.detect_expenses(_cleaned(spark, folder)))


def budget_targets(spark: SparkSession, folder: str) -> DataFrame:
    return budget.budget_targets(_accounts(spark, folder))


def budget_plan(spark: SparkSession, folder: str) -> DataFrame:
    marked = budget.detect_expenses(_cleaned(spark, folder))
    return budget.budget_plan(marked, budget.budget_targets(_accounts(spark, folder)))


def budget_advice(spark: SparkSession, folder: str) -> DataFrame:
    return budget.budget_advice(budget_plan(spark, folder))


def reconcile_plan(spark: SparkSession, folder: str) -> DataFrame:
    return budget.reconcile_plan(budget_plan(spark, folder))


def account_month_budget_plan(spark: SparkSession, folder: str) -> DataFrame:
    marked = budget.detect_expenses(_cleaned(spark, folder))
    return budget.account_month_plan(marked, budget.budget_targets(_accounts(spark, folder)))


def budget_vs_actual(spark: SparkSession, folder: str) -> DataFrame:
    """Whether accounts follow the advice: recommended spending and the next month's actual spending."""
    marked = budget.detect_expenses(_cleaned(spark, folder))
    return budget.budget_vs_actual(marked, account_month_budget_plan(spark, folder))


def budget_planner_report(spark: SparkSession, folder: str) -> DataFrame:
    cleaned = _cleaned(spark, folder)
    accounts = _accounts(spark, folder)
    summary = budget.budget_summary(cleaned, accounts)
    extremes = budget.extreme_categories(budget.exclude_income(cleaned), summary)
    targets = budget.budget_targets(accounts)
    plan = budget.budget_plan(budget.detect_expenses(cleaned), targets)
    return budget.planner_report(summary, extremes, targets, plan)
