"""Hand-worked cases on small rows built here, including odd values."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fintally.functions import keyword_category, merchant, parse_amount, parse_timestamp, title_case
from fintally.operators import budget, portfolio, spending


def _one_col(spark, values, name="v"):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, {name} string")


AMOUNTS = [("₹1,250.50", Decimal("1250.5")), ("-$45", Decimal("-45")), ("(45.00)", Decimal("45")),
           ("100 DR", Decimal("100")), ("Rs. 500", Decimal("0.5")), ("1e3", Decimal("13")),
           ("INR -1,234.50", Decimal("-1234.5")), ("Rs. 1,234.50", None), ("500-", None), ("1.2.3", None),
           ("void", None), ("-", None), ("NA", None), ("", None), (None, None), (".5", Decimal("0.5")),
           ("123456789012345", None), ("12345678901234.56", Decimal("12345678901234.56")),
           ("1.00005", Decimal("1.0001"))]


def test_amounts(spark):
    df = _one_col(spark, [a for a, _ in AMOUNTS]).select("i", parse_amount(F.col("v")).alias("a"))
    got = {r.i: r.a for r in df.collect()}
    for i, (_, want) in enumerate(AMOUNTS):
        assert (got[i] is None and want is None) or got[i] == want, AMOUNTS[i]


DATES = [("2024-03-05", dt.datetime(2024, 3, 5)), ("2024-03-05 14:22:10", dt.datetime(2024, 3, 5, 14, 22, 10)),
         ("2024-03-05T14:22:10", dt.datetime(2024, 3, 5, 14, 22, 10)), ("03/05/2024", dt.datetime(2024, 3, 5)),
         ("05-Mar-2024", dt.datetime(2024, 3, 5)), ("05-MAR-2024", dt.datetime(2024, 3, 5)),
         (" 2024-03-05\t", dt.datetime(2024, 3, 5)), ("25/03/2024", None), ("2023-02-30", None),
         ("pending", None), ("TBD", None), ("N/A", None), ("2024-03-05 24:00:00", None),
         ("2024-03-05 12:00:60", None), ("2024-3-5", None), ("31/31/2023", None), ("05-Foo-2024", None),
         ("2024-02-29", dt.datetime(2024, 2, 29))]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_dates_ignore_session_time_zone(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = _one_col(spark, [d for d, _ in DATES]).select("i", parse_timestamp(F.col("v")).alias("t"))
        got = {r.i: r.t for r in df.collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert df.schema["t"].dataType.typeName() == "timestamp_ntz"
    for i, (_, want) in enumerate(DATES):
        assert got[i] == want, DATES[i]


MERCHANTS = [("STARBUCKS #123 (Seattle)", "STARBUCKS", "food"),
             ("Amazon Retail Order Online Ltd", "Amazon Retail Order Online", "shopping"),
             ("AT&T phone x 42", "AT&T phone", "bills"), ("Hotel Pizza Bar", "Hotel Pizza Bar", "food"),
             ("Main St Pharmacy", "Main St Pharmacy", "shopping"), ("Las Vegas", "Las Vegas", "bills"),
             ("ub(x)er", "uber", "travel"), ("Food expense", "Food expense", "other"), ("0042", "", "other"),
             ("Café Nüra (Old Town", "Caf ra Old Town", "other"), (None, "", "other")]


def test_merchants_and_keyword_labels(spark):
    df = _one_col(spark, [m for m, _, _ in MERCHANTS]).withColumn("m", merchant(F.col("v")))
    df = df.withColumn("k", keyword_category([F.lower(F.trim(F.col("v"))), F.lower(F.col("m"))]))
    got = {r.i: (r.m, r.k) for r in df.collect()}
    for i, (_, m, k) in enumerate(MERCHANTS):
        assert got[i] == (m, k), MERCHANTS[i]


def test_title_case(spark):
    values = ["credit card bill", " food ", "e-commerce", "RENT", "o'neil", None]
    df = _one_col(spark, values).select("i", title_case(F.col("v")).alias("t"))
    got = [r.t for r in df.orderBy("i").collect()]
    assert got == ["Credit Card Bill", " Food ", "E-Commerce", "Rent", "O'Neil", ""]


PLAN_CASES = {
    # sheet: (rows of (category, amount, entry_type), income, {category: (current, recommended, delta)})
    1: ([("Rent", "-6000", None), ("Food", "-3000", None), ("Travel", "-1000", None), ("Salary", "50000", None)],
        50000, {"Rent": (6000, 24000, 18000), "Food": (3000, 12000, 9000), "Travel": (1000, 4000, 3000)}),
    2: ([("Food", "100", "Expense"), ("Gift", "900", "Income")], 1000, {"Food": (100, 800, 700)}),
    3: ([("Salary", "30000", None), ("Bonus", "5000", None), ("Food", "3000", None), ("Transfer", "2000", None)],
        20000, {"Bonus": (5000, 10000, 5000), "Food": (3000, 6000, 3000)}),
    4: ([("Food", "100", "Debit"), ("Salary March", "900", "Credit")], 1000, {"Food": (100, 800, 700)}),
    5: ([("Salary", "900", None)], 1000, {}),
    6: ([("Food", "0", None)], 1000, {"Food": (0, 0, 0)}),
    7: ([("A", "10", None), ("B", "10", None), ("C", "10", None)], 1250,
        {"A": (10, 333.33, 323.33), "B": (10, 333.33, 323.33), "C": (10, 333.33, 323.33)}),
}


def test_budget_plan_rules(spark):
    entries, accounts = [], []
    for sheet, (rows, income, _) in PLAN_CASES.items():
        accounts.append((sheet, Decimal(income), None))
        for j, (cat, amount, kind) in enumerate(rows):
            entries.append((sheet * 100 + j, sheet, sheet, dt.date(2024, 1, 1), cat, amount, kind))
    e = spark.createDataFrame(entries, "entry_id long, sheet_id long, account_id long, sheet_month date, "
                                       "category string, amount string, entry_type string")
    a = spark.createDataFrame(accounts, "account_id long, monthly_income decimal(18,2), savings_rate double")
    plan = budget.budget_plan(budget.detect_expenses(budget.clean_expense_amounts(e)), budget.budget_targets(a))
    got = {}
    for r in plan.collect():
        got.setdefault(r.sheet_id, {})[r.category] = (r.current_spend, r.recommended_spend, r.delta)
    for sheet, (_, _, want) in PLAN_CASES.items():
        assert got.get(sheet, {}) == {k: tuple(float(x) for x in v) for k, v in want.items()}, sheet
    gap = {r.sheet_id: r.gap for r in budget.reconcile_plan(plan).collect()}
    assert gap[7] == 0.01
    advice = {(r.sheet_id, r.category): r.advice for r in budget.budget_advice(plan).collect()}
    assert advice[(1, "Rent")] == "Increase Rent spending to ~24,000.00 (delta 18,000.00)"
    assert advice[(6, "Food")] == "Keep Food spending to ~0.00 (delta 0.00)"


def test_portfolio_example(spark):
    rows = [(1, 9, "A", "Equity", Decimal("1000"), Decimal("1200")),
            (2, 9, "B", "Debt", Decimal("2000"), Decimal("1900")),
            (3, 9, "A", "Equity", Decimal("500"), Decimal("650")),
            (4, 9, "C", None, Decimal("0"), Decimal("10"))]
    lots = spark.createDataFrame(rows, "lot_id long, account_id long, asset_name string, category string, "
                                       "amount_invested decimal(18,2), current_value decimal(18,2)")
    pl = portfolio.lot_profit_loss(lots)
    pct = {r.lot_id: r.profit_loss_pct for r in pl.collect()}
    assert pct == {1: 20.0, 2: -5.0, 3: 30.0, 4: None}
    s = portfolio.portfolio_summary(lots).first()
    assert (s.total_invested, s.total_value, s.net_profit) == (Decimal("3500"), Decimal("3760"), Decimal("260"))
    bw = portfolio.best_worst_lots(pl).first()
    assert (bw.best_lot_id, bw.worst_lot_id) == (3, 2)
    shares = {r.category: round(r.share_pct, 1) for r in portfolio.allocation(lots).collect()}
    assert shares == {"Equity": 49.3, "Debt": 50.7}
    ranks = [r.lot_id for r in portfolio.profit_ranking(pl).orderBy("rank").collect()]
    assert ranks == [2, 4, 3, 1]


def test_running_balance_example(spark):
    rows = [(1, 5, dt.datetime(2024, 1, 1), Decimal("500"), "Expense"),
            (2, 5, dt.datetime(2024, 1, 2), Decimal("10000"), "Income"),
            (3, 5, dt.datetime(2024, 1, 3), Decimal("1200"), " expense "),
            (4, 5, dt.datetime(2024, 1, 3), Decimal("-50"), None)]
    df = spark.createDataFrame(rows, "line_id long, account_id long, txn_ts timestamp_ntz, amount decimal(18,4), "
                                     "direction string").withColumn("amount_abs", F.abs("amount"))
    got = [float(r.balance) for r in spending.running_balance(df).orderBy("line_id").collect()]
    assert got == [-500.0, 9500.0, 8300.0, 8250.0]
