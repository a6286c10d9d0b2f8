"""End-to-end jobs write their outputs; statement CSV files read back into the line tables."""

import csv
import os

from fintally.operators import budget, portfolio
from fintally.plans import budget_reports, jobs, portfolio_reports


def test_budget_and_portfolio_jobs_write_outputs(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "odd")
    report = jobs.budget_job(spark, folder, str(tmp_path / "budget"))
    assert sorted(report.collect()) == sorted(budget_reports.budget_planner_report(spark, folder).collect())
    for name in ("budget_plan", "budget_advice", "plan_reconciliation", "invalid_accounts", "budget_report"):
        assert os.path.isdir(tmp_path / "budget" / name)
    report = jobs.portfolio_job(spark, folder, str(tmp_path / "portfolio"))
    assert sorted(report.collect()) == sorted(portfolio_reports.portfolio_analyzer_report(spark, folder).collect())
    for name in ("latest_holdings", "lot_profit_loss", "allocation", "profit_ranking", "portfolio_report"):
        assert os.path.isdir(tmp_path / "portfolio" / name)


def test_missing_columns_are_rejected_by_name(spark):
    sheet = spark.createDataFrame([(1, 2, 3, "Food")], "entry_id long, sheet_id long, account_id long, category string")
    try:
        budget.clean_expense_amounts(sheet)
    except ValueError as err:
        assert "amount" in str(err)
    else:
        raise AssertionError("sheet without amount accepted")
    lots = spark.createDataFrame([(1, "A")], "lot_id long, asset_name string")
    try:
        portfolio.latest_holdings(lots)
    except ValueError as err:
        assert "amount_invested" in str(err) and "current_value" in str(err)
    else:
        raise AssertionError("portfolio without lot columns accepted")


def test_statement_job_train_then_predict(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    model = str(tmp_path / "model")
    # The job's modes and outputs do not depend on the forest size, so a small forest keeps this fast;
    # the default forest is exercised in test_model.
    report = jobs.statement_job(spark, folder, str(tmp_path / "train"), jobs.TRAIN, model, {"trees": 20})
    labels = {r.label for r in report.collect()}
    assert {"accuracy", "macro avg", "weighted avg"} <= labels
    scored = jobs.statement_job(spark, folder, str(tmp_path / "both"), jobs.PREDICT, model)
    first = {r.line_id: r.predicted_category for r in scored.collect()}
    again = jobs.statement_job(spark, folder, str(tmp_path / "again"), jobs.PREDICT, model)
    assert {r.line_id: r.predicted_category for r in again.collect()} == first
    exported = spark.read.option("header", True).option("escape", '"').csv(str(tmp_path / "both" / "scored_lines_csv"))
    assert exported.count() == len(first)
    for name in ("unreadable_uploads", "quarantine", "normalized_lines", "spend_by_predicted_category",
                 "monthly_spend", "statement_insights"):
        assert os.path.isdir(tmp_path / "both" / name)
    assert os.path.isdir(tmp_path / "train" / "model_report")


def test_budget_category_choice_and_rounded_returns(spark):
    from decimal import Decimal

    from fintally.operators import budget as b
    from fintally.operators import portfolio as pf

    both = spark.createDataFrame([("food", "dining")], "category string, predicted_category string")
    assert b.with_budget_category(both).first().category == "dining"
    none = spark.createDataFrame([(1,)], "amount int")
    assert b.with_budget_category(none).first().category == "other"
    lots = spark.createDataFrame([(1, 1, "A", "Equity", Decimal("3"), Decimal("4"))],
                                 "lot_id long, account_id long, asset_name string, category string, "
                                 "amount_invested decimal(18,2), current_value decimal(18,2)")
    assert pf.lot_profit_loss(lots, places=2).first().profit_loss_pct == 33.33
