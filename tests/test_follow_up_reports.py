"""Recurring payments and followed advice, worked by hand."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from fintally.operators import budget, spending


def test_runs_of_months_cross_new_year_and_break_at_gaps(spark):
    paid = [("Gym", "2023-11-02", -10), ("GYM", "2023-12-02", -20), ("Gym", "2024-01-02", -30), ("Gym", "2024-01-09", -40),
            ("Gym", "2024-03-02", -10), ("Gym", "2024-04-02", -10), ("Shop", "2024-01-01", -5), ("Shop", "2024-02-01", 5),
            ("Shop", "2024-03-01", -5), ("", "2024-01-01", -1), ("", "2024-02-01", -1), ("", "2024-03-01", -1)]
    lines = spark.createDataFrame([(1, *p) for p in paid], "account_id long, merchant string, day string, amount int").select(
        "account_id", "merchant", F.col("day").cast("timestamp_ntz").alias("txn_ts"), "amount", F.abs("amount").alias("amount_abs"))
    assert [r.asDict() for r in spending.recurring_payments(lines).collect()] == [
        {"account_id": 1, "merchant": "Gym", "first_month": dt.date(2023, 11, 1), "last_month": dt.date(2024, 1, 1),
         "months": 3, "payments": 4, "typical_amount": 25.0}]


def test_advice_is_compared_with_the_next_month(spark):
    january, february = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    plan = spark.createDataFrame(
        [(1, january, "Food ", 5.0, 8.0), (1, january, "food", 1.0, 2.0), (1, january, None, 1.0, 1.0), (1, february, "food", 7.0, 9.0)],
        "account_id long, sheet_month date, category string, current_spend double, recommended_spend double")
    marked = spark.createDataFrame(
        [(1, january, "food", -6.0, True), (1, february, "FOOD", -7.0, True), (1, february, "food", 99.0, False)],
        "account_id long, sheet_month date, category string, amount double, is_expense boolean")
    rows = {(r.sheet_month, r.category): tuple(r)[3:] for r in budget.budget_vs_actual(marked, plan).collect()}
    assert rows == {(january, "food"): (6.0, 10.0, Decimal("7.0000"), -3.0), (january, None): (1.0, 1.0, Decimal("0.0000"), -1.0),
                    (february, "food"): (7.0, 9.0, None, None)}


def test_drift_counts_lines_by_segment_and_month(spark):
    lines = spark.createDataFrame(
        [(1, "2024-01-05", "food", "food"), (1, "2024-01-31", "food", "rent"), (2, "2024-01-01", "other", "food"), (3, "2024-02-01", "a", "a")],
        "account_id long, day string, keyword_category string, predicted_category string").withColumn("txn_ts", F.col("day").cast("timestamp_ntz"))
    accounts = spark.createDataFrame([(1, "home"), (2, "home")], "account_id long, segment string")
    assert {tuple(r) for r in spending.category_drift(lines, accounts).collect()} == {
        ("home", dt.date(2024, 1, 1), 3, 2, 2 / 3), (None, dt.date(2024, 2, 1), 1, 0, 0.0)}
