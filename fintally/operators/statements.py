"""Bank statement loading: column roles, current lines, parsing and data quality.

Statement files arrive as an upload row (with the file's header line) and one
row per delivered data row (cells ``field_1``, ``field_2`` and so on as raw text).
Rows may arrive twice, late, or again as corrections, so every job starts from
the *current* lines: the latest delivery per ``line_id`` of an upload whose
header could be read.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fintally.functions.keywords import keyword_category
from fintally.functions.parsing import parse_amount, parse_timestamp
from fintally.functions.text import clean_text, merchant, missing_as_null
from fintally.operators.windows import latest_per_key

log = logging.getLogger(__name__)

# Header aliases that give a column its role. A column named exactly like the
# role wins; otherwise the leftmost column with an alias.
DATE_ALIASES = ("date", "date/time", "txn_date", "transaction_date", "timestamp", "time")
DESCRIPTION_ALIASES = ("description", "desc", "narration", "details", "memo", "mode",
                       "merchant", "sub category")
AMOUNT_ALIASES = ("amount", "amt", "money", "value", "debit", "credit", "income/expense")

# Optional columns carried alongside the roles: output name and header name.
EXTRA_COLUMNS = (("category", "category"), ("mode", "mode"),
                 ("sub_category", "sub category"), ("direction", "income/expense"))

ROLE_FIELDS = ("date_field", "description_field", "amount_field", "category_field",
               "mode_field", "sub_category_field", "direction_field")

STATUS_OK = "ok"
STATUS_NO_DESCRIPTION = "no_description"
STATUS_REJECTED = "rejected"


# --------------------------------------------------------------------------
# Column roles per upload
# --------------------------------------------------------------------------

def header_names(header_line: Column) -> Column:
    """The header split on commas, each name trimmed and lower-cased."""
    return F.transform(F.split(header_line, ","), lambda n: clean_text(n))


def _leftmost(names: Column, predicate) -> Column:
    positions = F.when(F.size(names) > 0, F.sequence(F.lit(1), F.size(names)))
    return F.array_min(F.filter(positions, lambda i: predicate(F.element_at(names, i), i)))


def _role(names: Column, exact: str, aliases: Sequence[str]) -> Column:
    alias_list = [F.lit(a) for a in aliases]
    return F.coalesce(
        _leftmost(names, lambda n, i: n == F.lit(exact)),
        _leftmost(names, lambda n, i: n.isin(*alias_list)),
    )


def resolve_roles(uploads: DataFrame) -> DataFrame:
    """Which field of each upload holds the date, description, amount and extras.

    One row per upload with 1-based positions (null when absent), the parsed
    header names and a status: ``rejected`` without a date or amount column,
    ``no_description`` without a description column, else ``ok``.
    """
    return with_roles(uploads.select(
        "upload_id", "account_id", header_names(F.col("header_line")).alias("header_names")))


def with_roles(files: DataFrame) -> DataFrame:
    """``files``, which has ``header_names``, with the position of each role and the status."""
    staged = files.select(
        "*",
        _role(F.col("header_names"), "date", DATE_ALIASES).alias("date_field"),
        _role(F.col("header_names"), "description", DESCRIPTION_ALIASES).alias("description_field"),
        _role(F.col("header_names"), "amount", AMOUNT_ALIASES).alias("amount_field"),
    )
    taken = [F.col("date_field"), F.col("description_field"), F.col("amount_field")]

    def free(i: Column) -> Column:
        return ~F.coalesce(F.array_contains(F.array(*[F.coalesce(t, F.lit(0)) for t in taken]), i),
                           F.lit(False))

    extras = [
        _leftmost(F.col("header_names"), lambda n, i, h=header: (n == F.lit(h)) & free(i)).alias(f"{name}_field")
        for name, header in EXTRA_COLUMNS
    ]
    return staged.select("*", *extras).withColumn("status", role_status())


def role_status() -> Column:
    return (F.when(F.col("date_field").isNull() | F.col("amount_field").isNull(), F.lit(STATUS_REJECTED))
            .when(F.col("description_field").isNull(), F.lit(STATUS_NO_DESCRIPTION))
            .otherwise(F.lit(STATUS_OK)))


def report_unreadable_uploads(roles: DataFrame) -> DataFrame:
    """Uploads that cannot be loaded or load without descriptions, with the header names found."""
    return roles.filter(F.col("status") != STATUS_OK).select(
        "upload_id", "account_id", "status", F.array_join("header_names", ", ").alias("header_names_found"))


def apply_role_overrides(roles: DataFrame, overrides: DataFrame) -> DataFrame:
    """Let callers name the date, description and amount positions of chosen uploads.

    ``overrides`` has ``upload_id`` and any of ``date_field``,
    ``description_field`` and ``amount_field``; a non-null position wins over
    detection, and an overridden upload is accepted if it then has a date and
    an amount.
    """
    cols = [c for c in ("date_field", "description_field", "amount_field") if c in overrides.columns]
    o = overrides.select("upload_id", *[F.col(c).cast("int").alias(f"_o_{c}") for c in cols])
    joined = roles.join(o, "upload_id", "left")
    out = joined.select(
        *[F.coalesce(F.col(f"_o_{c}"), F.col(c)).alias(c) if c in cols else F.col(c) for c in roles.columns])
    return out.withColumn("status", role_status())


# --------------------------------------------------------------------------
# Current lines of accepted uploads
# --------------------------------------------------------------------------

def field_cells(lines: DataFrame) -> Column:
    """The cells of a line in file order, from however many ``field_<n>`` columns the table has."""
    width = max((int(c[6:]) for c in lines.columns if c.startswith("field_") and c[6:].isdigit()), default=0)
    return F.array(*[F.col(f"field_{i}") if f"field_{i}" in lines.columns else F.lit(None).cast("string")
                     for i in range(1, width + 1)]).cast("array<string>")


def role_cells(cells: Column) -> list[Column]:
    """The raw text of each role, from a line's cells and its file's role positions; null where there is none."""
    texts = [F.try_element_at(cells, F.col(f"{name}_field")).alias(f"{name}_text")
             for name in ("date", "amount", "description", *[name for name, _ in EXTRA_COLUMNS])]
    return [*texts, F.col("amount_field").isNotNull().alias("has_amount_field"),
            F.col("category_field").isNotNull().alias("has_category_field"),
            F.col("direction_field").isNotNull().alias("has_direction_field")]


def current_lines(lines: DataFrame) -> DataFrame:
    """The latest delivery of every line_id; exact repeats count once."""
    return latest_per_key(lines, ["line_id"], "received_at")


def accepted_lines(lines: DataFrame, roles: DataFrame) -> DataFrame:
    """Current lines of uploads that are not rejected, with raw role cells and parsed values.

    The latest delivery of a line is found with a window partitioned by
    upload_id alone (a line_id belongs to one upload, and a file holds at most
    thousands of rows), ordered by line_id and newest first: a row is kept
    when the previous row has another line_id. That window reuses a join on
    upload_id, and later per-upload steps (previews, per-file counts) reuse
    its partitioning. Dates and amounts are parsed before the window: a later
    filter on them cannot move below the window, so each parser runs once.
    """
    accepted = roles.filter(F.col("status") != STATUS_REJECTED).select("upload_id", *ROLE_FIELDS)
    joined = lines.join(accepted, "upload_id")
    cells = joined.select(
        "line_id", "upload_id", "account_id", "line_no", "received_at",
        *role_cells(field_cells(lines)))
    parsed = cells.select("*", parse_timestamp(F.col("date_text")).alias("txn_ts"),
                          parse_amount(F.col("amount_text")).alias("amount"))
    in_file = Window.partitionBy("upload_id").orderBy(F.col("line_id"), F.col("received_at").desc())
    previous = F.lag("line_id").over(in_file)
    return (parsed.withColumn("_previous", previous)
            .filter(F.col("_previous").isNull() | (F.col("_previous") != F.col("line_id")))
            .drop("_previous"))


def with_parsed_cells(accepted: DataFrame) -> DataFrame:
    """Ensures ``txn_ts`` and ``amount`` parsed from the raw date and amount cells are present."""
    if "txn_ts" in accepted.columns and "amount" in accepted.columns:
        return accepted
    return accepted.withColumn("txn_ts", parse_timestamp(F.col("date_text"))) \
                   .withColumn("amount", parse_amount(F.col("amount_text")))


def normalize(accepted: DataFrame) -> DataFrame:
    """Typed, cleaned transactions: lines whose date and amount parse, with features.

    Narrow transformations only; no shuffle beyond what produced ``accepted``.
    """
    parsed = with_parsed_cells(accepted).filter(F.col("txn_ts").isNotNull() & F.col("amount").isNotNull())
    description = F.coalesce(missing_as_null(F.col("description_text")), F.lit(""))
    return parsed.select(
        "line_id", "upload_id", "account_id", "line_no", "txn_ts", "amount",
        description.alias("description"),
        clean_text(description).alias("description_clean"),
        F.abs("amount").alias("amount_abs"),
        (F.col("amount") > 0).alias("is_credit"),
        F.date_format("txn_ts", "EEEE").alias("day_of_week"),
        F.month("txn_ts").alias("month"),
        F.year("txn_ts").alias("year"),
        *[missing_as_null(F.col(f"{name}_text")).alias(name) for name, _ in EXTRA_COLUMNS],
        "has_category_field", "has_direction_field",
    )


def normalize_statement_lines(lines: DataFrame, uploads: DataFrame) -> DataFrame:
    """The whole loader: roles, current lines, parsing and features."""
    return normalize(accepted_lines(lines, resolve_roles(uploads)))


NORMALIZED_COLUMNS = ("line_id", "upload_id", "account_id", "line_no", "txn_ts", "amount",
                      "description", "description_clean", "amount_abs", "is_credit",
                      "day_of_week", "month", "year", "category", "mode", "sub_category",
                      "direction")


def with_merchant(df: DataFrame, description: str = "description") -> DataFrame:
    """Adds ``merchant``, derived from the description with its case kept."""
    return df.withColumn("merchant", merchant(F.col(description)))


def with_keyword_category(df: DataFrame) -> DataFrame:
    """Adds ``merchant`` (if absent) and ``keyword_category`` from the ordered keyword rules."""
    if "merchant" not in df.columns:
        df = with_merchant(df)
    return df.withColumn("keyword_category",
                         keyword_category([F.col("description_clean"), F.lower(F.col("merchant"))]))


# --------------------------------------------------------------------------
# Parsing, quarantine and quality reports
# --------------------------------------------------------------------------

def parsed_amounts(accepted: DataFrame) -> DataFrame:
    """Raw and parsed amount of every current line of an upload with an amount column."""
    return with_parsed_cells(accepted).filter("has_amount_field").select("line_id", "amount_text", "amount")


def parsed_dates(accepted: DataFrame) -> DataFrame:
    """Raw and parsed date of every current line of an accepted upload."""
    return with_parsed_cells(accepted).select("line_id", "date_text", "txn_ts")


def quarantine(accepted: DataFrame) -> DataFrame:
    """Current lines the loader drops because the date or the amount does not parse."""
    parsed = with_parsed_cells(accepted)
    bad_date = F.col("txn_ts").isNull()
    bad_amount = F.col("amount").isNull()
    reason = (F.when(bad_date & bad_amount, F.lit("bad_date_and_amount"))
              .when(bad_date, F.lit("bad_date"))
              .when(bad_amount, F.lit("bad_amount")))
    return parsed.filter(bad_date | bad_amount).select(
        "line_id", "upload_id", "account_id", reason.alias("reason"),
        missing_as_null(F.col("date_text")).alias("date_text"),
        missing_as_null(F.col("amount_text")).alias("amount_text"))


def line_quality(lines: DataFrame, uploads: DataFrame) -> DataFrame:
    """Per-upload counts of delivered rows, repeats, corrections, unparsed and kept lines.

    Every upload appears, including those with no rows; no count is null.
    """
    roles = resolve_roles(uploads)
    # One shuffle on upload_id and one sort, which can spill, tell repeats and versions of a line apart; a
    # file holds at most thousands of rows, so no key is hot.
    versions = Window.partitionBy("upload_id", "line_id").orderBy("received_at")
    deliveries = lines.select("upload_id", "line_id", "received_at").repartition("upload_id").select(
        "upload_id", F.row_number().over(versions).alias("_row"), F.dense_rank().over(versions).alias("_version"),
        (~F.col("received_at").eqNullSafe(F.lag("received_at").over(versions))).alias("_new"))
    first = F.col("_row") == 1
    delivered = deliveries.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("rows_delivered"),
        F.count_if(first).alias("distinct_lines"),
        F.count_if(first | F.col("_new")).alias("_pairs"),
        F.count_if(F.col("_new") & (F.col("_version") == 2)).alias("corrected_lines"))
    parsed = with_parsed_cells(accepted_lines(lines, roles))
    outcome = parsed.groupBy("upload_id").agg(
        F.count(F.when(F.col("txn_ts").isNull(), 1)).alias("bad_date"),
        F.count(F.when(F.col("amount").isNull(), 1)).alias("bad_amount"),
        F.count(F.when(F.col("txn_ts").isNotNull() & F.col("amount").isNotNull(), 1)).alias("kept"))
    zero = F.lit(0).cast("bigint")
    return (roles.select("upload_id", "status")
            .join(delivered, "upload_id", "left")
            .join(outcome, "upload_id", "left")
            .select(
                "upload_id", "status",
                F.coalesce("rows_delivered", zero).cast("bigint").alias("rows_delivered"),
                F.coalesce("distinct_lines", zero).alias("distinct_lines"),
                F.coalesce(F.col("rows_delivered") - F.col("_pairs"), zero).cast("bigint").alias("exact_repeats"),
                F.coalesce("corrected_lines", zero).alias("corrected_lines"),
                F.coalesce("bad_date", zero).alias("bad_date"),
                F.coalesce("bad_amount", zero).alias("bad_amount"),
                F.coalesce("kept", zero).alias("kept")))


def row_reconciliation(lines: DataFrame, uploads: DataFrame) -> DataFrame:
    """Declared row count of each upload against the distinct line_ids that arrived."""
    arrived = lines.select("upload_id", "line_id", "line_no").repartition("upload_id").groupBy("upload_id").agg(
        F.count_distinct("line_id").alias("_received"), F.max("line_no").alias("max_line_no"))
    received = F.coalesce(F.col("_received"), F.lit(0).cast("bigint"))
    declared = F.col("declared_rows")
    return uploads.join(arrived, "upload_id", "left").select(
        "upload_id", "account_id", "declared_rows",
        received.alias("received_lines"),
        "max_line_no",
        F.when(declared.isNotNull(), declared == received).alias("matches"),
        (declared.cast("bigint") - received).alias("missing_lines"))


def preview(normalized: DataFrame, rows: int = 50) -> DataFrame:
    """The first ``rows`` cleaned lines of every upload by line_no (a per-file top-k).

    The ``row_number() <= rows`` filter becomes a group limit applied on both
    sides of the shuffle, so a huge upload sends at most ``rows`` lines per map task.
    """
    w = Window.partitionBy("upload_id").orderBy("line_no", "line_id")
    return (normalized.withColumn("_n", F.row_number().over(w))
            .filter(F.col("_n") <= rows)
            .select("line_id", "upload_id", "line_no", "txn_ts", "description", "amount"))


def merge_description(lines: DataFrame, uploads: DataFrame,
                      extras: Sequence[str] = ("mode", "sub_category")) -> DataFrame:
    """Description followed by the chosen extra cells, space-separated.

    A missing description is ``''``; an extra role the upload lacks, or a
    missing cell, adds nothing. Cells keep their case and inner white space.
    Only lines the loader keeps (date and amount parse) are returned.
    """
    parsed = with_parsed_cells(accepted_lines(lines, resolve_roles(uploads)))
    base = F.coalesce(missing_as_null(F.col("description_text")), F.lit(""))
    parts = [base]
    for name in extras:
        cell = missing_as_null(F.col(f"{name}_text"))
        parts.append(F.when(cell.isNotNull(), F.concat(F.lit(" "), cell)).otherwise(F.lit("")))
    return (parsed.filter(F.col("txn_ts").isNotNull() & F.col("amount").isNotNull())
            .select("line_id", F.concat(*parts).alias("merged_description")))


def normalize_with_mapping(lines: DataFrame, uploads: DataFrame, mapping: DataFrame) -> DataFrame:
    """The loader with caller-given date, description and amount positions per upload."""
    roles = apply_role_overrides(resolve_roles(uploads), mapping)
    return normalize(accepted_lines(lines, roles)).select(
        "line_id", "upload_id", "account_id", "txn_ts", "amount", "description")


def warn_unreadable(roles: DataFrame, examples: int = 20) -> None:
    """Log how many uploads are rejected or lack descriptions, with some examples."""
    unreadable = report_unreadable_uploads(roles)
    counts = {r.status: r["count"] for r in unreadable.groupBy("status").count().collect()}
    if counts:
        log.warning("uploads that cannot be loaded in full: %s; report_unreadable_uploads lists them all", counts)
    for row in unreadable.limit(examples).collect():
        log.warning("for example, upload %s %s; header names found: %s", row.upload_id, row.status, row.header_names_found)
