"""From files as users upload them to transactions, budget plans and portfolio reports.

Each function takes a SparkSession and the folder of tables. Files are parsed once, to the
checkpoint folder. What a job sets aside or reports beside its result is written to new folders
under ``reports/`` there, and the log names each with its row count.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fintally.functions.parsing import parse_amount
from fintally.functions.text import clean_text, missing_as_null
from fintally.operators import budget, portfolio, statements
from fintally.session import checkpoint_root, reliable_checkpoint
from fintally.sources.tables import ACCOUNTS, UPLOADED_FILES, read_table
from fintally.sources.uploaded_files import parse_files

log = logging.getLogger(__name__)


def write_report(rows: DataFrame, name: str) -> None:
    """Write ``rows`` to a new report folder and log where it is."""
    path = f"{checkpoint_root(rows.sparkSession)}/reports/{name}-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    log.warning("%s: %d rows in %s", name, rows.sparkSession.read.schema(rows.schema).parquet(path).count(), path)


def parsed_files(spark: SparkSession, folder: str, kind: str | None = None) -> DataFrame:
    """Every file, or those of one kind, with its ``header_names`` trimmed and lower-cased."""
    files = read_table(spark, folder, UPLOADED_FILES)
    parsed = parse_files(files if kind is None else files.filter(F.col("kind") == kind))
    return reliable_checkpoint(parsed.withColumn("header_names", F.transform("header", clean_text)))


def read_uploaded_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per cell of every data record, with the name its column has in the header."""
    files = parsed_files(spark, folder)
    write_report(files.filter("problem IS NOT NULL").select("file_id", "account_id", "problem"), "unreadable-files")
    records = files.select("file_id", "header_names", F.posexplode("records").alias("row", "cells"))
    return records.select("file_id", "row", "header_names", F.posexplode("cells").alias("column", "cell")).select(
        "file_id", (F.col("row") + 1).alias("row_no"), (F.col("column") + 1).alias("column_no"),
        F.get("header_names", F.col("column")).alias("column_name"), "cell")


def import_statement_files(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned, categorised transactions of all uploaded statement files."""
    files = statements.with_roles(parsed_files(spark, folder, "statement").withColumnRenamed("file_id", "upload_id"))
    write_report(files.filter(F.col("problem").isNotNull() | (F.col("status") != statements.STATUS_OK)).select(
        "upload_id", "account_id", "status", "problem", "header_names"), "statement-files-not-loaded-in-full")
    records = files.filter(F.col("status") != statements.STATUS_REJECTED).select(
        "upload_id", "account_id", *statements.ROLE_FIELDS, F.posexplode("records").alias("row", "cells"))
    row_no = F.col("row") + 1
    lines = statements.with_parsed_cells(records.select(
        row_no.cast("long").alias("line_id"), "upload_id", "account_id", row_no.alias("line_no"),
        *statements.role_cells(F.col("cells"))))
    write_report(statements.quarantine(lines), "statement-records-not-parsed")
    return statements.with_keyword_category(statements.normalize(lines)).select(
        F.col("upload_id").alias("file_id"), F.col("line_no").alias("row_no"), "account_id", "txn_ts", "amount",
        "description", "merchant", "keyword_category")


def merge_overlapping_statements(spark: SparkSession, folder: str) -> DataFrame:
    """One ledger per account: a transaction exported in several files counts once.

    Equal rows of one file are separate transactions, so the file with most of them gives their number.
    """
    same = ["account_id", "txn_date", "amount", "description_clean"]
    rows = import_statement_files(spark, folder).select(
        "file_id", "account_id", F.to_date("txn_ts").alias("txn_date"), "amount",
        clean_text("description").alias("description_clean"))
    return rows.groupBy(*same, "file_id").count().groupBy(*same).agg(
        F.max("count").alias("transactions"), F.count("*").alias("files"), F.sum("count").alias("records")
    ).withColumn("surplus_records", F.col("records") - F.col("transactions"))


def _with_required(files: DataFrame, required: tuple[str, ...], report: str) -> DataFrame:
    """Readable files that have all ``required`` columns; the others are reported with what they lack."""
    lacking = F.array_except(F.array(*map(F.lit, required)), "header_names")
    checked = files.withColumn("missing_columns", lacking)
    accepted = F.col("problem").isNull() & (F.size("missing_columns") == 0)
    write_report(checked.filter(~accepted).select("file_id", "account_id", "problem", "missing_columns"), report)
    return checked.filter(accepted)


def _named(name: str) -> Column:
    """A record's cell in the leftmost column called ``name``; null without such a column."""
    place = F.array_position("header_names", name)
    return F.when(place > 0, F.get("cells", (place - 1).cast("int")))


def budget_expense_files(spark: SparkSession, folder: str) -> DataFrame:
    """A spending plan per uploaded expense sheet, from the account's monthly income."""
    files = _with_required(parsed_files(spark, folder, "expenses"), budget.REQUIRED_SHEET_COLUMNS, "expense-files-rejected")
    entries = files.select("file_id", "account_id", "header_names", F.posexplode("records").alias("row", "cells")).select(
        (F.col("row") + 1).cast("long").alias("entry_id"), F.col("file_id").alias("sheet_id"), "account_id",
        missing_as_null(_named("category")).alias("category"), _named("amount").alias("amount"),
        # A sheet with this column is read by it even where its cells are empty.
        F.when(F.array_contains("header_names", "income/expense"),
               F.coalesce(_named("income/expense"), F.lit(""))).alias("entry_type"))
    cleaned, accounts = budget.clean_expense_amounts(entries), read_table(spark, folder, ACCOUNTS)
    plan = budget.budget_plan(budget.detect_expenses(cleaned), budget.budget_targets(accounts))
    summary = budget.budget_summary(cleaned.withColumn("sheet_month", F.lit(None).cast("date")), accounts)
    write_report(summary, "expense-file-summaries")
    write_report(budget.extreme_categories(budget.exclude_income(cleaned), summary), "expense-file-extremes")
    write_report(budget.budget_advice(plan), "expense-file-advice")
    write_report(budget.reconcile_plan(plan), "expense-file-reconciliation")
    return plan.withColumnRenamed("sheet_id", "file_id")


def analyze_portfolio_files(spark: SparkSession, folder: str) -> DataFrame:
    """Totals, net return and best and worst lots of each uploaded portfolio, also of one without lots."""
    files = _with_required(parsed_files(spark, folder, "portfolio"), portfolio.REQUIRED_LOT_COLUMNS,
                           "portfolio-files-rejected")
    # The portfolio operators group by account; here each file stands alone.
    lots = files.select("file_id", "header_names", F.posexplode("records").alias("row", "cells")).select(
        (F.col("row") + 1).alias("lot_id"), F.col("file_id").alias("account_id"), _named("asset_name").alias("asset_name"),
        _named("category").alias("category"), parse_amount(_named("amount_invested")).alias("amount_invested"),
        parse_amount(_named("current_value")).alias("current_value"))
    profit = portfolio.lot_profit_loss(lots)
    write_report(profit.withColumnRenamed("account_id", "file_id"), "portfolio-file-lots")
    write_report(portfolio.allocation(lots).withColumnRenamed("account_id", "file_id"), "portfolio-file-allocation")
    totals = portfolio.portfolio_summary(lots).join(portfolio.best_worst_lots(profit), "account_id")
    zero = F.lit(0)
    return files.select("file_id", "account_id").join(totals.withColumnRenamed("account_id", "file_id"), "file_id", "left").select(
        "file_id", "account_id", F.coalesce("lots", zero).cast("long").alias("lots"),
        *[F.coalesce(c, zero).cast(t).alias(c) for c, t in (
            ("total_invested", "decimal(28,4)"), ("total_value", "decimal(28,4)"), ("net_profit", "decimal(29,4)"),
            ("net_profit_pct", "double"))],
        "best_asset", "best_pct", "worst_asset", "worst_pct")
