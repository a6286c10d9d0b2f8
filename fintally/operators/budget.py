"""Budget jobs over monthly expense sheets and account salaries.

Expense entries are typed by hand: amounts are raw text and categories vary
in case and padding. Two views of "spending" exist, each kept on purpose:

* the summary (total spent, savings, extremes, shares) drops income-like
  categories by words and sums *signed* amounts;
* the plan picks expense rows with one of four rules chosen per sheet and
  shares the spendable budget in proportion to each category's spend.

Per-sheet decisions are computed with a grouped aggregate joined back on the
sheet key, never a window over raw rows, so a very large sheet is combined
map-side instead of landing in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fintally.functions.numbers import money_text, percent_of, round_half_even
from fintally.functions.parsing import AMOUNT_TYPE, parse_amount
from fintally.functions.text import clean_text, title_case

# Category words that mark an entry as income for the budget summary
# (matched as substrings, ignoring case).
SUMMARY_INCOME_WORDS = ("salary", "income", "deposit", "credit", "bonus")
# Category words that mark an entry as income for the budget plan.
PLAN_INCOME_WORDS = ("salary", "income", "deposit", "payroll", "employer", "transfer")

DEFAULT_SAVINGS_RATE = 0.20
MIN_NONZERO_TOTAL = 1e-9
TOTAL_TYPE = "decimal(28,4)"

STATUS_OK = "ok"
STATUS_INVALID_INCOME = "invalid_income"
STATUS_INVALID_RATE = "invalid_rate"

REQUIRED_SHEET_COLUMNS = ("amount", "category")


def require_columns(df: DataFrame, names: Sequence[str], what: str = "input") -> None:
    """Raise ``ValueError`` naming the required columns that ``df`` lacks."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks required column(s): {', '.join(missing)}")


# --------------------------------------------------------------------------
# Entry-level cleaning and selection
# --------------------------------------------------------------------------

def clean_expense_amounts(entries: DataFrame) -> DataFrame:
    """Every entry with its raw amount and the parsed amount, unreadable amounts as 0."""
    require_columns(entries, REQUIRED_SHEET_COLUMNS, "expense sheet")
    return entries.select(
        "entry_id", "sheet_id", "account_id", "category",
        F.col("amount").alias("amount_text"),
        F.coalesce(parse_amount(F.col("amount")), F.lit(0).cast(AMOUNT_TYPE)).alias("amount"),
        *[c for c in ("sheet_month", "entry_type") if c in entries.columns])


def _contains_any(text: Column, words: Sequence[str]) -> Column:
    cond = None
    for w in words:
        c = text.contains(w)
        cond = c if cond is None else (cond | c)
    return cond


def is_summary_income(category: Column, words: Sequence[str] = SUMMARY_INCOME_WORDS) -> Column:
    """True when the category contains an income word (ignoring case); null category is false."""
    return F.coalesce(_contains_any(F.lower(category), words), F.lit(False))


def exclude_income(cleaned: DataFrame, words: Sequence[str] = SUMMARY_INCOME_WORDS) -> DataFrame:
    """Entries kept for the budget summary: income-like categories dropped, null categories kept."""
    return cleaned.filter(~is_summary_income(F.col("category"), words))


def with_budget_category(df: DataFrame) -> DataFrame:
    """The category the plan groups by: ``predicted_category`` if the table has
    one, else ``category``, else the constant 'other'. The choice is by column
    presence, never per row."""
    if "predicted_category" in df.columns:
        chosen = F.col("predicted_category")
    elif "category" in df.columns:
        chosen = F.col("category")
    else:
        chosen = F.lit("other")
    return df.withColumn("category", chosen)


def detect_expenses(cleaned: DataFrame, words: Sequence[str] = PLAN_INCOME_WORDS,
                    sheet: Sequence[str] = ("sheet_id",), typed: str = "entry_type IS NOT NULL") -> DataFrame:
    """Mark the entries the budget plan treats as expenses, with the rule used per sheet.

    A sheet has an entry type if ``typed`` holds for any of its rows.

    Rule 1: the sheet has a negative amount, so expenses are negative rows.
    Rule 2: else, the sheet has an entry type, so rows whose type contains 'exp'.
    Rule 3: else, rows whose category is not exactly an income word.
    Rule 4: when the chosen rule selects nothing, rows whose category contains
    no income word.
    """
    cat = F.coalesce(clean_text(F.col("category")), F.lit(""))
    typ = F.coalesce(clean_text(F.col("entry_type")), F.lit(""))
    rows = cleaned.select(
        "*",
        (F.col("amount") < 0).alias("_neg"),
        F.expr(typed).alias("_typed"),
        typ.contains("exp").alias("_exp"),
        (~cat.isin(*words)).alias("_not_income"),
        (~_contains_any(cat, words)).alias("_no_income_word"))
    flags = rows.groupBy(*sheet).agg(
        F.bool_or("_neg").alias("_any_neg"),
        F.bool_or("_typed").alias("_any_typed"),
        F.bool_or("_exp").alias("_any_exp"),
        F.bool_or("_not_income").alias("_any_not_income"))
    first = (F.when(F.col("_any_neg"), 1).when(F.col("_any_typed"), 2).otherwise(3))
    selects = (F.when(F.col("_any_neg"), True).when(F.col("_any_typed"), F.col("_any_exp"))
               .otherwise(F.col("_any_not_income")))
    flags = flags.select(*sheet, F.when(selects, first).otherwise(4).cast("int").alias("rule"))
    marked = rows.join(flags, list(sheet))
    is_expense = (F.when(F.col("rule") == 1, F.col("_neg"))
                  .when(F.col("rule") == 2, F.col("_exp"))
                  .when(F.col("rule") == 3, F.col("_not_income"))
                  .otherwise(F.col("_no_income_word")))
    return marked.select(*cleaned.columns, is_expense.alias("is_expense"), "rule")


# --------------------------------------------------------------------------
# Budget summary
# --------------------------------------------------------------------------

def valid_incomes(accounts: DataFrame) -> DataFrame:
    """Accounts with a usable salary: non-null and not negative."""
    return accounts.filter(F.col("monthly_income").isNotNull() & (F.col("monthly_income") >= 0)) \
                   .select("account_id", F.col("monthly_income").alias("income"))


def budget_summary(cleaned: DataFrame, accounts: DataFrame,
                   words: Sequence[str] = SUMMARY_INCOME_WORDS) -> DataFrame:
    """Per sheet: signed spending over non-income entries, savings from salary, overspending.

    Income rows in the sheet never add to the salary; each sheet is compared
    with the whole monthly income.
    """
    kept_amount = F.when(~is_summary_income(F.col("category"), words), F.col("amount"))
    sheets = cleaned.groupBy("sheet_id").agg(
        F.max("account_id").alias("account_id"),
        F.max("sheet_month").alias("sheet_month"),
        F.coalesce(F.sum(kept_amount), F.lit(0).cast(TOTAL_TYPE)).alias("total_spent"))
    return sheets.join(valid_incomes(accounts), "account_id").select(
        "sheet_id", "account_id", "sheet_month", "total_spent", "income",
        (F.col("income") - F.col("total_spent")).alias("savings"),
        (F.col("total_spent") > F.col("income")).alias("overspending"))


def overspending_sheets(summary: DataFrame) -> DataFrame:
    return summary.filter(F.col("overspending")).select(
        "sheet_id", "account_id", "total_spent", "income",
        (F.col("total_spent") - F.col("income")).alias("excess"))


def category_totals(kept: DataFrame, sheet: Sequence[str] = ("sheet_id",)) -> DataFrame:
    """Signed sum per sheet and non-null category text, exactly as stored."""
    return kept.filter(F.col("category").isNotNull()).groupBy(*sheet, "category") \
               .agg(F.sum("amount").alias("total"))


def extreme_categories(kept: DataFrame, summary: DataFrame) -> DataFrame:
    """Highest and lowest category by signed sum per summary sheet; ties to ascending text."""
    totals = category_totals(kept)
    ext = totals.groupBy("sheet_id").agg(
        F.min_by("category", F.struct((-F.col("total")).alias("t"), F.col("category").alias("c"))).alias("highest"),
        F.min_by("category", F.struct(F.col("total").alias("t"), F.col("category").alias("c"))).alias("lowest"))
    na = F.lit("N/A")
    return summary.select("sheet_id").join(ext, "sheet_id", "left").select(
        "sheet_id", F.coalesce("highest", na).alias("highest_category"),
        F.coalesce("lowest", na).alias("lowest_category"))


def category_share(kept: DataFrame) -> DataFrame:
    """Each category's signed total and its percentage of the sheet's totals."""
    totals = category_totals(kept)
    sheet_sum = F.sum("total").over(Window.partitionBy("sheet_id"))
    return totals.select("sheet_id", "category", "total", percent_of(F.col("total"), sheet_sum).alias("share_pct"))


# --------------------------------------------------------------------------
# Budget plan
# --------------------------------------------------------------------------

def budget_targets(accounts: DataFrame, default_rate: float = DEFAULT_SAVINGS_RATE) -> DataFrame:
    """Savings target and spendable budget per account; invalid inputs get a status, not an error."""
    if not 0.0 <= default_rate <= 1.0:
        raise ValueError(f"savings rate must lie in 0..1, got {default_rate}")
    income = F.col("monthly_income")
    rate = F.coalesce(F.col("savings_rate"), F.lit(default_rate))
    status = (F.when(income.isNull() | (income < 0), F.lit(STATUS_INVALID_INCOME))
              .when((F.col("rate") < 0) | (F.col("rate") > 1), F.lit(STATUS_INVALID_RATE))
              .otherwise(F.lit(STATUS_OK)))
    target = income.cast("double") * F.col("rate")
    ok = F.col("status") == STATUS_OK
    return (accounts.select("account_id", "monthly_income", rate.cast("double").alias("rate"))
            .withColumn("status", status)
            .select("account_id", "monthly_income", "rate", "status",
                    F.when(ok, round_half_even(target)).alias("target_savings"),
                    F.when(ok, round_half_even(F.greatest(income.cast("double") - target, F.lit(0.0))))
                    .alias("spendable_budget")))


def current_spend(marked: DataFrame, keys: Sequence[str] = ("sheet_id",)) -> DataFrame:
    """Absolute spend per ``keys`` and raw category over the rows marked as expenses."""
    return marked.filter("is_expense").groupBy(*keys, "category") \
                 .agg(F.sum(F.abs("amount")).alias("current_spend"))


def allocate(spend: DataFrame, targets: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Share each group's spendable budget in proportion to its categories' spend.

    ``spend`` has ``keys`` (including account_id), category and current_spend;
    ``targets`` comes from ``budget_targets``. Only accounts with status 'ok'
    are planned. Amounts are rounded to cents half to even and the delta is
    the rounded difference of the rounded values.
    """
    ok = targets.filter(F.col("status") == STATUS_OK).select("account_id", "target_savings", "spendable_budget")
    total = F.sum("current_spend").over(Window.partitionBy(*keys))
    share = (F.col("spendable_budget") * F.col("current_spend").cast("double")) / F.col("_total").cast("double")
    recommended = F.when(F.col("_total") <= F.lit(MIN_NONZERO_TOTAL), F.lit(0.0)).otherwise(share)
    planned = (spend.join(ok, "account_id")
               .withColumn("_total", total)
               .select(*keys, "category",
                       round_half_even(F.col("current_spend")).alias("current_spend"),
                       round_half_even(recommended).alias("recommended_spend"),
                       "target_savings", "spendable_budget"))
    delta = round_half_even(F.col("recommended_spend") - F.col("current_spend")) + F.lit(0.0)
    return planned.select(*keys, "category", "current_spend", "recommended_spend", delta.alias("delta"),
                          "target_savings", "spendable_budget")


def budget_plan(marked: DataFrame, targets: DataFrame) -> DataFrame:
    """Plan rows per sheet and category."""
    return allocate(current_spend(marked, ("sheet_id", "account_id")), targets, ("sheet_id", "account_id"))


def account_month_plan(marked: DataFrame, targets: DataFrame) -> DataFrame:
    """Plan rows per account, month and category, pooling the month's sheets."""
    keys = ("account_id", "sheet_month")
    return allocate(current_spend(marked, keys), targets, keys)


def predicted_category_plan(scored: DataFrame, targets: DataFrame) -> DataFrame:
    """Plan rows per account, month and predicted category, from scored statement lines instead of typed sheets.

    Expense lines are chosen file by file, as for sheets, with the line's direction as its entry type.
    """
    entries = with_budget_category(scored).select(
        "upload_id", "account_id", F.trunc(F.to_date("txn_ts"), "month").alias("month_start"), "category", "amount",
        F.col("direction").alias("entry_type"), "has_direction_field")
    marked = detect_expenses(entries, sheet=("upload_id",), typed="has_direction_field")
    keys = ("account_id", "month_start")
    return allocate(current_spend(marked, keys), targets, keys).withColumnRenamed("category", "predicted_category")


def budget_vs_actual(marked: DataFrame, plan: DataFrame) -> DataFrame:
    """Each month's recommended spending per category beside what was spent the month after.

    Categories are compared trimmed and lower-cased. The next month's spending is 0 when its sheets
    lack the category and null when the account has no sheet for that month.
    """
    category = clean_text(F.col("category")).alias("category")
    advised = plan.groupBy("account_id", "sheet_month", category).agg(
        *[round_half_even(F.sum(c)).alias(c) for c in ("current_spend", "recommended_spend")])
    # The advice for a month is compared with the sheets of the next one.
    advised_month = F.add_months(F.trunc("sheet_month", "month"), -1).alias("_month")
    spent = marked.groupBy(F.col("account_id").alias("_account"), advised_month, category.alias("_category")).agg(
        F.coalesce(F.sum(F.when(F.col("is_expense"), F.abs("amount"))), F.lit(0)).cast(TOTAL_TYPE).alias("_spent"))
    months = spent.select(F.col("_account").alias("_known"), F.col("_month").alias("_known_month")).distinct()
    month = F.trunc("sheet_month", "month")
    rows = (advised.join(months, (F.col("account_id") == F.col("_known")) & (month == F.col("_known_month")), "left")
            .join(spent, (F.col("account_id") == F.col("_account")) & (month == F.col("_month"))
                  & F.col("category").eqNullSafe(F.col("_category")), "left"))
    actual = F.when(F.col("_known").isNotNull(), F.coalesce("_spent", F.lit(0))).cast(TOTAL_TYPE)
    return rows.select("account_id", "sheet_month", "category", "current_spend", "recommended_spend",
                       actual.alias("next_month_spend"),
                       F.round(actual.cast("double") - F.col("recommended_spend"), 4).alias("gap"))


def budget_advice(plan: DataFrame) -> DataFrame:
    """One advice line per plan row: reduce, increase or keep spending."""
    action = (F.when(F.col("delta") < 0, F.lit("Reduce"))
              .when(F.col("delta") > 0, F.lit("Increase")).otherwise(F.lit("Keep")))
    advice = F.concat(action, F.lit(" "), title_case(F.col("category")), F.lit(" spending to ~"),
                      money_text(F.col("recommended_spend")), F.lit(" (delta "),
                      money_text(F.col("delta")), F.lit(")"))
    return plan.select("sheet_id", "category", advice.alias("advice"))


def reconcile_plan(plan: DataFrame) -> DataFrame:
    """Per sheet: the targets, category count, summed recommendations and the gap to the budget.

    Recommendations are whole cents, so they are summed as decimals to keep
    the total independent of partitioning.
    """
    summed = plan.groupBy("sheet_id").agg(
        F.max("target_savings").alias("target_savings"),
        F.max("spendable_budget").alias("spendable_budget"),
        F.count(F.lit(1)).alias("categories"),
        F.sum(F.col("recommended_spend").cast("decimal(20,2)")).cast("double").alias("recommended_total"))
    return summed.withColumn(
        "gap", round_half_even(F.col("spendable_budget") - F.col("recommended_total")) + F.lit(0.0))


def planner_report(summary: DataFrame, extremes: DataFrame, targets: DataFrame, plan: DataFrame) -> DataFrame:
    """One row per sheet of an account with status 'ok': summary, extremes, targets and plan totals."""
    ok = targets.filter(F.col("status") == STATUS_OK).select("account_id", "target_savings", "spendable_budget")
    planned = plan.groupBy("sheet_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.col("recommended_spend").cast("decimal(20,2)")).cast("double").alias("_total"))
    return (summary.join(ok, "account_id").join(extremes, "sheet_id", "left").join(planned, "sheet_id", "left")
            .select("sheet_id", "account_id", "total_spent", "savings", "overspending",
                    "highest_category", "lowest_category", "target_savings", "spendable_budget",
                    F.coalesce("_n", F.lit(0).cast("bigint")).alias("planned_categories"),
                    F.coalesce("_total", F.lit(0.0)).alias("recommended_total")))
