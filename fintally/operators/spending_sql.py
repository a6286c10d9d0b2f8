"""Reference SQL (DuckDB dialect) for the spending reports.

Built on the loader CTEs in ``statements_sql``; ``labelled`` holds normalised
lines with ``merchant`` and ``keyword_category``.
"""

from fintally.operators.statements_sql import LOADER_CTES

SPEND_BY_CATEGORY = LOADER_CTES + """
SELECT account_id, keyword_category, sum(amount_abs) AS total_abs, count(*) AS lines
FROM labelled GROUP BY account_id, keyword_category
"""

MONTHLY_SPEND_TREND = LOADER_CTES + """
SELECT account_id, CAST(date_trunc('month', txn_ts) AS DATE) AS month_start,
       sum(amount_abs) AS total_abs, count(*) AS lines
FROM lines GROUP BY ALL
"""

SPEND_BY_MERCHANT = LOADER_CTES + """
SELECT account_id, merchant, sum(amount_abs) AS total_abs, count(*) AS lines
FROM merchants GROUP BY account_id, merchant
"""

CASH_FLOW_TOTALS = LOADER_CTES + """
SELECT account_id,
  coalesce(sum(amount_abs) FILTER (WHERE amount < 0), 0) AS total_spent,
  coalesce(sum(amount) FILTER (WHERE amount > 0), 0) AS total_income
FROM lines GROUP BY account_id
"""

_MERCHANT_RANKS = """
, merchant_totals AS (
  SELECT account_id, merchant, sum(amount_abs) AS total_abs FROM merchants GROUP BY account_id, merchant
), merchant_ranks AS (
  SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY total_abs DESC, merchant COLLATE "C" ASC) AS rank
  FROM merchant_totals
)
"""

TOP_MERCHANTS = LOADER_CTES + _MERCHANT_RANKS + """
SELECT account_id, CAST(rank AS INTEGER) AS rank, merchant, total_abs FROM merchant_ranks WHERE rank <= 15
"""

TOP_MERCHANT = LOADER_CTES + _MERCHANT_RANKS + """
SELECT account_id, merchant, total_abs FROM merchant_ranks WHERE rank = 1
"""

_CATEGORY_RANKS = """
, category_totals AS (
  SELECT account_id, keyword_category, sum(amount_abs) AS total_abs FROM labelled GROUP BY ALL
), category_ranks AS (
  SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY total_abs DESC, keyword_category ASC) AS rank
  FROM category_totals
), top_cats AS (
  SELECT account_id, string_agg(keyword_category, ', ' ORDER BY rank) AS top_categories
  FROM category_ranks WHERE rank <= 3 GROUP BY account_id
)
"""

TOP_CATEGORIES = LOADER_CTES + _CATEGORY_RANKS + """
SELECT account_id, top_categories FROM top_cats
"""

_BIGGEST = """
, biggest AS (
  SELECT account_id, line_id, description, amount, amount_abs FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY amount_abs DESC, line_id ASC) AS n FROM lines)
  WHERE n = 1
)
"""

BIGGEST_TRANSACTION = LOADER_CTES + _BIGGEST + """
SELECT account_id, line_id, description, amount, amount_abs FROM biggest
"""

STATEMENT_INSIGHTS = LOADER_CTES + _MERCHANT_RANKS + _CATEGORY_RANKS + _BIGGEST + """
, flows AS (
  SELECT account_id,
    coalesce(sum(amount_abs) FILTER (WHERE amount < 0), 0) AS total_spent,
    coalesce(sum(amount) FILTER (WHERE amount > 0), 0) AS total_income
  FROM lines GROUP BY account_id
)
SELECT f.account_id, f.total_spent, f.total_income, c.top_categories,
  m.merchant AS top_merchant, m.total_abs AS top_merchant_total,
  b.line_id AS biggest_line_id, b.description AS biggest_description, b.amount_abs AS biggest_amount_abs
FROM flows f
LEFT JOIN top_cats c USING (account_id)
LEFT JOIN (SELECT * FROM merchant_ranks WHERE rank = 1) m USING (account_id)
LEFT JOIN biggest b USING (account_id)
"""

RUNNING_BALANCE = LOADER_CTES + """
, signed AS (
  SELECT line_id, account_id, txn_ts,
    CASE WHEN contains(coalesce(lower(regexp_replace(direction, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g')), ''), 'exp') THEN -amount_abs
         WHEN contains(coalesce(lower(regexp_replace(direction, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g')), ''), 'inc') THEN amount_abs
         ELSE amount END AS signed_amount
  FROM lines
)
SELECT line_id, account_id, txn_ts, signed_amount,
  sum(signed_amount) OVER (PARTITION BY account_id ORDER BY txn_ts, line_id
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS balance
FROM signed
"""

MONTHLY_CATEGORY_SPEND = LOADER_CTES + """
SELECT account_id, CAST(date_trunc('month', txn_ts) AS DATE) AS month_start, keyword_category,
  sum(amount_abs) AS total_abs,
  coalesce(sum(amount_abs) FILTER (WHERE amount < 0), 0) AS debit_total,
  coalesce(sum(amount) FILTER (WHERE amount > 0), 0) AS credit_total,
  count(*) AS lines
FROM labelled GROUP BY ALL
"""

ACCOUNT_BALANCES = LOADER_CTES + r"""
SELECT account_id,
  sum(CASE WHEN contains(coalesce(lower(regexp_replace(direction, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g')), ''), 'exp') THEN -amount_abs
           WHEN contains(coalesce(lower(regexp_replace(direction, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g')), ''), 'inc') THEN amount_abs
           ELSE amount END) AS balance,
  count(*) AS lines, max(txn_ts) AS last_txn_ts
FROM lines GROUP BY account_id
"""
