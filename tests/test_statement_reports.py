"""Statement loader and spending reports against reference SQL, on the shipped tables."""

import os

import pytest

from fintally.operators import spending_sql, statements_sql
from fintally.plans import statement_reports as q
from tests.support import assert_same_rows, duck

CASES = [
    (q.resolve_statement_roles, statements_sql.UPLOAD_ROLES),
    (q.normalize_statement_lines, statements_sql.NORMALIZED_LINES),
    (q.parse_statement_amounts, statements_sql.PARSED_AMOUNTS),
    (q.parse_statement_dates, statements_sql.PARSED_DATES),
    (q.quarantine_unparsed_lines, statements_sql.QUARANTINED_LINES),
    (q.statement_line_quality, statements_sql.LINE_QUALITY),
    (q.upload_row_reconciliation, statements_sql.ROW_RECONCILIATION),
    (q.statement_preview, statements_sql.STATEMENT_PREVIEW),
    (q.merge_description_fields, statements_sql.MERGED_DESCRIPTIONS),
    (q.extract_merchants, statements_sql.MERCHANTS),
    (q.keyword_labels, statements_sql.KEYWORD_LABELS),
    (q.spend_by_category, spending_sql.SPEND_BY_CATEGORY),
    (q.monthly_spend_trend, spending_sql.MONTHLY_SPEND_TREND),
    (q.spend_by_merchant, spending_sql.SPEND_BY_MERCHANT),
    (q.cash_flow_totals, spending_sql.CASH_FLOW_TOTALS),
    (q.top_merchants, spending_sql.TOP_MERCHANTS),
    (q.top_merchant, spending_sql.TOP_MERCHANT),
    (q.top_categories, spending_sql.TOP_CATEGORIES),
    (q.biggest_transaction, spending_sql.BIGGEST_TRANSACTION),
    (q.statement_insights, spending_sql.STATEMENT_INSIGHTS),
    (q.running_balance, spending_sql.RUNNING_BALANCE),
    (q.monthly_category_spend, spending_sql.MONTHLY_CATEGORY_SPEND),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, scale, query, sql):
    folder = os.path.join(data_root, scale)
    assert_same_rows(query(spark, folder), duck(folder), sql)
