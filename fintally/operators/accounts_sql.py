"""Reference SQL (DuckDB) for the reports that follow accounts over time or compare them."""

from fintally.operators.statements_sql import LOADER_CTES

_SIGNED = LOADER_CTES + r"""
, signed AS (
  SELECT *, lower(coalesce(direction, '')) AS d,
    CASE WHEN contains(d, 'exp') THEN -amount_abs WHEN contains(d, 'inc') THEN amount_abs ELSE amount END AS signed_amount
  FROM labelled
),
paid AS (SELECT * FROM signed WHERE signed_amount < 0)
"""

UNUSUAL_PAYMENTS = _SIGNED + """
, usual AS (
  SELECT account_id, keyword_category, median(CAST(amount_abs AS DECIMAL(28,6))) AS usual, count(*) AS n
  FROM paid GROUP BY ALL HAVING count(*) >= 10
),
deviation AS (
  SELECT account_id, keyword_category, median(abs(CAST(amount_abs AS DECIMAL(28,6)) - usual)) AS deviation
  FROM paid JOIN usual USING (account_id, keyword_category) GROUP BY ALL
)
SELECT line_id, account_id, keyword_category, amount_abs, CAST(usual AS DOUBLE) AS usual_amount,
  CAST(deviation AS DOUBLE) AS usual_deviation
FROM paid JOIN usual USING (account_id, keyword_category) JOIN deviation USING (account_id, keyword_category)
WHERE amount_abs - usual > 10 * deviation
"""

PEER_COMPARISON = _SIGNED + """
, spent AS (
  SELECT account_id, segment, keyword_category, CAST(sum(amount_abs) AS DOUBLE) AS spent
  FROM paid JOIN accounts USING (account_id) GROUP BY ALL
),
peers AS (SELECT account_id, segment, sum(spent) AS total FROM spent GROUP BY ALL),
kinds AS (SELECT DISTINCT segment, keyword_category FROM spent),
shares AS (
  SELECT p.account_id, p.segment, k.keyword_category, 100 * coalesce(s.spent, 0) / p.total AS share_pct
  FROM peers p JOIN kinds k USING (segment)
  LEFT JOIN spent s ON s.account_id = p.account_id AND s.keyword_category = k.keyword_category
)
SELECT account_id, segment, keyword_category, share_pct,
  median(share_pct) OVER (PARTITION BY segment, keyword_category) AS segment_median_pct,
  count(*) OVER (PARTITION BY segment, keyword_category) AS peers
FROM shares
"""

MISSING_STATEMENT_PERIODS = LOADER_CTES + """
, files AS (
  SELECT account_id, CAST(min(txn_ts) AS DATE) AS first, CAST(max(txn_ts) AS DATE) AS last
  FROM lines GROUP BY account_id, upload_id
),
days AS (
  SELECT account_id, CAST(unnest(generate_series(min(first), max(last), INTERVAL 1 DAY)) AS DATE) AS day
  FROM files GROUP BY account_id
),
missing AS (SELECT * FROM days d WHERE NOT EXISTS (SELECT 1 FROM files f WHERE f.account_id = d.account_id AND d.day BETWEEN f.first AND f.last)),
runs AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY account_id ORDER BY day) AS INTEGER) AS run FROM missing)
SELECT account_id, min(day) AS first_day, max(day) AS last_day, CAST(count(*) AS INTEGER) AS days FROM runs GROUP BY account_id, run
"""

MONTHLY_NET_WORTH = _SIGNED + """
, activity AS (
  SELECT account_id, CAST(txn_ts AS DATE) AS day FROM signed UNION ALL SELECT account_id, CAST(valued_at AS DATE) FROM holdings
),
months AS (
  SELECT account_id, CAST(last_day(unnest(generate_series(date_trunc('month', min(day)), date_trunc('month', max(day)), INTERVAL 1 MONTH))) AS DATE) AS month_end
  FROM activity GROUP BY account_id
),
cash AS (
  SELECT account_id, month_end, sum(signed_amount) AS cash FROM months JOIN signed USING (account_id)
  WHERE txn_ts < month_end + INTERVAL 1 DAY GROUP BY ALL
),
known AS (
  SELECT account_id, month_end, lot_id, arg_max(coalesce(current_value, 0), valued_at) AS v FROM months JOIN holdings USING (account_id)
  WHERE valued_at < month_end + INTERVAL 1 DAY GROUP BY ALL
),
worth AS (SELECT account_id, month_end, sum(v) AS worth FROM known GROUP BY ALL)
SELECT account_id, month_end, coalesce(cash, 0) AS cash_balance, coalesce(worth, 0) AS portfolio_value,
  coalesce(cash, 0) + coalesce(worth, 0) AS net_worth
FROM months LEFT JOIN cash USING (account_id, month_end) LEFT JOIN worth USING (account_id, month_end)
"""
