"""Reference SQL (DuckDB dialect) for the portfolio reports, over ``holdings``."""

PORTFOLIO_CTES = """
WITH latest AS (
  SELECT lot_id, account_id, asset_name, category, amount_invested, current_value, date_invested, risk_level, valued_at
  FROM (SELECT *, row_number() OVER (PARTITION BY lot_id ORDER BY valued_at DESC) AS rn FROM holdings) WHERE rn = 1
),
pl AS (
  SELECT lot_id, account_id, asset_name, category, amount_invested, current_value,
    current_value - amount_invested AS profit_loss,
    CASE WHEN amount_invested = 0 THEN NULL
         ELSE CAST(current_value - amount_invested AS DOUBLE) * 100.0 / CAST(amount_invested AS DOUBLE) END AS profit_loss_pct
  FROM latest
),
summary AS (
  SELECT account_id, count(*) AS lots,
    coalesce(sum(amount_invested), 0) AS total_invested, coalesce(sum(current_value), 0) AS total_value,
    coalesce(sum(current_value), 0) - coalesce(sum(amount_invested), 0) AS net_profit,
    CASE WHEN coalesce(sum(amount_invested), 0) > 0
         THEN CAST(coalesce(sum(current_value), 0) - coalesce(sum(amount_invested), 0) AS DOUBLE) * 100.0
              / CAST(sum(amount_invested) AS DOUBLE) ELSE 0.0 END AS net_profit_pct
  FROM latest GROUP BY account_id
),
bw AS (
  SELECT a.account_id,
    b.lot_id AS best_lot_id, b.asset_name AS best_asset, b.profit_loss_pct AS best_pct,
    w.lot_id AS worst_lot_id, w.asset_name AS worst_asset, w.profit_loss_pct AS worst_pct
  FROM (SELECT DISTINCT account_id FROM latest) a
  LEFT JOIN (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY profit_loss_pct DESC, lot_id) AS n
             FROM pl WHERE profit_loss_pct IS NOT NULL) WHERE n = 1) b USING (account_id)
  LEFT JOIN (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY profit_loss_pct ASC, lot_id) AS n
             FROM pl WHERE profit_loss_pct IS NOT NULL) WHERE n = 1) w USING (account_id)
)
"""

LATEST_HOLDINGS = PORTFOLIO_CTES + "SELECT * FROM latest"

LOT_PROFIT_LOSS = PORTFOLIO_CTES + "SELECT * FROM pl"

PORTFOLIO_SUMMARY = PORTFOLIO_CTES + "SELECT * FROM summary"

BEST_WORST_LOTS = PORTFOLIO_CTES + "SELECT * FROM bw"

ALLOCATION_BY_CATEGORY = PORTFOLIO_CTES + """
SELECT account_id, category, value,
  CASE WHEN sum(value) OVER (PARTITION BY account_id) = 0 THEN NULL
       ELSE CAST(value AS DOUBLE) * 100.0 / CAST(sum(value) OVER (PARTITION BY account_id) AS DOUBLE) END AS share_pct
FROM (SELECT account_id, category, coalesce(sum(current_value), 0) AS value
      FROM latest WHERE category IS NOT NULL GROUP BY account_id, category)
"""

PROFIT_RANKING = PORTFOLIO_CTES + """
SELECT lot_id, account_id, asset_name, profit_loss,
  CAST(row_number() OVER (PARTITION BY account_id ORDER BY profit_loss ASC NULLS LAST, lot_id) AS INTEGER) AS rank
FROM pl
"""

HOLDINGS_BY_ASSET = PORTFOLIO_CTES + """
SELECT account_id, asset_name, count(*) AS lots,
  coalesce(sum(amount_invested), 0) AS total_invested, coalesce(sum(current_value), 0) AS total_value,
  coalesce(sum(current_value), 0) - coalesce(sum(amount_invested), 0) AS net_profit
FROM latest GROUP BY account_id, asset_name
"""

PORTFOLIO_VALUE_HISTORY = """
WITH spans AS (
  SELECT account_id, CAST(date_trunc('month', min(valued_at)) AS DATE) AS first_month,
         CAST(date_trunc('month', max(valued_at)) AS DATE) AS last_month
  FROM holdings GROUP BY account_id
),
months AS (
  SELECT account_id, CAST(m AS DATE) AS month_start, CAST(last_day(m) AS DATE) AS month_end
  FROM spans, LATERAL unnest(generate_series(first_month, last_month, INTERVAL 1 MONTH)) AS t(m)
),
known AS (
  SELECT m.account_id, m.month_end, h.lot_id, h.current_value,
    row_number() OVER (PARTITION BY m.account_id, m.month_end, h.lot_id ORDER BY h.valued_at DESC) AS rn
  FROM months m JOIN holdings h ON h.account_id = m.account_id AND h.valued_at < m.month_end + INTERVAL 1 DAY
)
SELECT m.account_id, m.month_end, CAST(coalesce(k.lots, 0) AS BIGINT) AS lots, coalesce(k.value, 0) AS value
FROM months m LEFT JOIN (
  SELECT account_id, month_end, count(*) AS lots, coalesce(sum(current_value), 0) AS value
  FROM known WHERE rn = 1 GROUP BY account_id, month_end) k USING (account_id, month_end)
"""

PORTFOLIO_ANALYZER_REPORT = PORTFOLIO_CTES + """
SELECT s.account_id, s.lots, s.total_invested, s.total_value, s.net_profit, s.net_profit_pct,
  b.best_asset, b.best_pct, b.worst_asset, b.worst_pct
FROM summary s JOIN bw b USING (account_id)
"""
