"""End-to-end jobs that read the tables, write every output and return the main result.

* ``statement_job``: read uploads and lines, report unreadable files,
  quarantine unparsed lines, write the normalised lines, train the category
  model (or load a saved one), score every line and export the scored lines
  as UTF-8 CSV with a header, plus per-account spending summaries and the
  held-out model report.
* ``budget_job``: validate sheets and per-account incomes and savings rates,
  then write the plan, the advice lines, the plan reconciliation and the
  per-sheet report.
* ``portfolio_job``: validate the lot columns, keep each lot's latest
  valuation, then write the lot table with profit and return, the
  allocation, the profit ranking and the per-account report.

Outputs go to sub-folders of ``out``, which must not exist yet: a job never
replaces files it did not write, so each run gets its own output folder.
"""

from __future__ import annotations

import logging
import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fintally.operators import budget, categorizer, portfolio, spending, statements
from fintally.plans.categorizer_reports import new_model_path, save_model
from fintally.session import reliable_checkpoint
from fintally.sources.csv import write_csv
from fintally.sources.tables import (
    ACCOUNTS,
    EXPENSE_ENTRIES,
    HOLDINGS,
    STATEMENT_LINES,
    STATEMENT_UPLOADS,
    read_table,
)

log = logging.getLogger(__name__)

TRAIN = "train"
PREDICT = "predict"
BOTH = "both"


def _write_table(df: DataFrame, path: str) -> None:
    df.write.mode("errorifexists").parquet(path)


def statement_job(spark: SparkSession, folder: str, out: str, mode: str = BOTH,
                  model_path: str | None = None, forest: dict | None = None) -> DataFrame:
    """Clean, label, train and/or score every statement line; returns the scored lines.

    ``mode`` is train (returns the held-out report), predict (loads the
    model at ``model_path``) or both. Training saves the model to
    ``model_path``, which must not exist yet (default: a new folder under the
    checkpoint root). ``forest`` overrides model settings such as ``trees``.
    """
    if mode not in (TRAIN, PREDICT, BOTH):
        raise ValueError(f"mode must be one of {TRAIN}, {PREDICT}, {BOTH}")
    if mode == PREDICT and model_path is None:
        raise ValueError("predict mode needs the path of a saved model")
    lines = read_table(spark, folder, STATEMENT_LINES)
    roles = statements.resolve_roles(read_table(spark, folder, STATEMENT_UPLOADS))
    statements.warn_unreadable(roles)
    _write_table(statements.report_unreadable_uploads(roles), os.path.join(out, "unreadable_uploads"))
    accepted = reliable_checkpoint(statements.accepted_lines(lines, roles))
    _write_table(statements.quarantine(accepted), os.path.join(out, "quarantine"))
    normalized = statements.normalize(accepted)
    _write_table(normalized.select(*statements.NORMALIZED_COLUMNS), os.path.join(out, "normalized_lines"))
    frame = categorizer.with_training_labels(statements.with_keyword_category(normalized))
    path = model_path or new_model_path(spark, folder, **(forest or {}))
    if mode in (TRAIN, BOTH):
        model, report = _train(frame, path, forest or {})
        _write_table(report, os.path.join(out, "model_report"))
        if mode == TRAIN:
            return report
    else:
        model = PipelineModel.load(path)
    scored = categorizer.predict(model, frame).select(
        "line_id", "account_id", "txn_ts", "description", "amount", "amount_abs", "merchant",
        "keyword_category", "predicted_category")
    scored = reliable_checkpoint(scored)
    write_csv(scored, os.path.join(out, "scored_lines_csv"))
    _write_table(spending.spend_by_category(scored, category="predicted_category"),
                 os.path.join(out, "spend_by_predicted_category"))
    _write_table(spending.monthly_spend_trend(scored), os.path.join(out, "monthly_spend"))
    _write_table(spending.statement_insights(scored), os.path.join(out, "statement_insights"))
    return scored


def _train(frame: DataFrame, path: str, forest: dict) -> tuple[PipelineModel, DataFrame]:
    split = categorizer.stratified_split(frame).select("line_id", "split")
    rows = frame.join(split, "line_id", "left").persist()
    try:
        model = categorizer.fit_categorizer(rows.filter(F.col("split") == "train"), **forest)
        save_model(model, path)
        test = categorizer.predict(model, rows.filter(F.col("split") == "test"))
        report = reliable_checkpoint(categorizer.classification_report(
            test.select(F.col("label").alias("truth"), F.col("predicted_category").alias("prediction"))))
    finally:
        rows.unpersist()
    return model, report


def budget_job(spark: SparkSession, folder: str, out: str,
               default_rate: float = budget.DEFAULT_SAVINGS_RATE) -> DataFrame:
    """Budget summaries and plans for every expense sheet; returns the per-sheet report."""
    entries = read_table(spark, folder, EXPENSE_ENTRIES)
    accounts = read_table(spark, folder, ACCOUNTS)
    cleaned = reliable_checkpoint(budget.clean_expense_amounts(entries))
    targets = reliable_checkpoint(budget.budget_targets(accounts, default_rate))
    _write_table(targets.filter(F.col("status") != budget.STATUS_OK), os.path.join(out, "invalid_accounts"))
    summary = budget.budget_summary(cleaned, accounts)
    extremes = budget.extreme_categories(budget.exclude_income(cleaned), summary)
    plan = reliable_checkpoint(budget.budget_plan(budget.detect_expenses(cleaned), targets))
    _write_table(plan, os.path.join(out, "budget_plan"))
    _write_table(budget.budget_advice(plan), os.path.join(out, "budget_advice"))
    _write_table(budget.reconcile_plan(plan), os.path.join(out, "plan_reconciliation"))
    report = budget.planner_report(summary, extremes, targets, plan)
    _write_table(report, os.path.join(out, "budget_report"))
    return report


def portfolio_job(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Portfolio tables for every account; returns the per-account report."""
    holdings = read_table(spark, folder, HOLDINGS)
    latest = reliable_checkpoint(portfolio.latest_holdings(holdings))
    _write_table(latest, os.path.join(out, "latest_holdings"))
    lots = reliable_checkpoint(portfolio.lot_profit_loss(latest))
    _write_table(lots, os.path.join(out, "lot_profit_loss"))
    _write_table(portfolio.allocation(latest), os.path.join(out, "allocation"))
    _write_table(portfolio.profit_ranking(lots), os.path.join(out, "profit_ranking"))
    summary = portfolio.portfolio_summary(latest)
    extremes = portfolio.best_worst_lots(lots)
    report = summary.join(extremes, "account_id").select(
        "account_id", "lots", "total_invested", "total_value", "net_profit", "net_profit_pct",
        "best_asset", "best_pct", "worst_asset", "worst_pct")
    _write_table(report, os.path.join(out, "portfolio_report"))
    return report
