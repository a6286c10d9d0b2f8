"""Reference SQL (DuckDB dialect) for the budget jobs, over ``expense_entries`` and ``accounts``."""

BUDGET_CTES = r"""
WITH cleaned AS (
  SELECT entry_id, sheet_id, account_id, sheet_month, category, entry_type, amount AS amount_text,
    coalesce(CASE
      WHEN amount IS NULL OR amount IN ('', 'NA', 'N/A', 'n/a', 'null', 'NULL', 'NaN', 'nan', 'None', '<NA>') THEN NULL
      WHEN regexp_full_match(regexp_replace(amount, '[^0-9.\-]', '', 'g'), '-?[0-9]{0,14}(\.[0-9]*)?')
           AND regexp_matches(regexp_replace(amount, '[^0-9.\-]', '', 'g'), '[0-9]')
        THEN try_cast(regexp_replace(amount, '[^0-9.\-]', '', 'g') AS DECIMAL(18,4)) END,
      CAST(0 AS DECIMAL(18,4))) AS amount
  FROM expense_entries
),
kept AS (
  SELECT * FROM cleaned
  WHERE NOT coalesce(contains(lower(category), 'salary') OR contains(lower(category), 'income')
        OR contains(lower(category), 'deposit') OR contains(lower(category), 'credit')
        OR contains(lower(category), 'bonus'), false)
),
norm AS (
  SELECT *,
    coalesce(lower(regexp_replace(category, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g')), '') AS cat,
    coalesce(lower(regexp_replace(entry_type, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g')), '') AS typ
  FROM cleaned
),
sheet_rules AS (
  SELECT sheet_id,
    CASE WHEN bool_or(amount < 0) THEN 1
         WHEN bool_or(entry_type IS NOT NULL) THEN CASE WHEN bool_or(contains(typ, 'exp')) THEN 2 ELSE 4 END
         ELSE CASE WHEN bool_or(cat NOT IN ('salary', 'income', 'deposit', 'payroll', 'employer', 'transfer')) THEN 3 ELSE 4 END
    END AS rule
  FROM norm GROUP BY sheet_id
),
marked AS (
  SELECT n.entry_id, n.sheet_id, n.account_id, n.sheet_month, n.category, n.amount, CAST(r.rule AS INTEGER) AS rule,
    CASE r.rule
      WHEN 1 THEN n.amount < 0
      WHEN 2 THEN contains(n.typ, 'exp')
      WHEN 3 THEN n.cat NOT IN ('salary', 'income', 'deposit', 'payroll', 'employer', 'transfer')
      ELSE NOT (contains(n.cat, 'salary') OR contains(n.cat, 'income') OR contains(n.cat, 'deposit')
                OR contains(n.cat, 'payroll') OR contains(n.cat, 'employer') OR contains(n.cat, 'transfer'))
    END AS is_expense
  FROM norm n JOIN sheet_rules r USING (sheet_id)
),
summary AS (
  SELECT s.sheet_id, s.account_id, s.sheet_month, s.total_spent, a.monthly_income AS income,
         a.monthly_income - s.total_spent AS savings, s.total_spent > a.monthly_income AS overspending
  FROM (
    SELECT c.sheet_id, max(c.account_id) AS account_id, max(c.sheet_month) AS sheet_month,
      coalesce(sum(c.amount) FILTER (WHERE NOT coalesce(contains(lower(c.category), 'salary') OR contains(lower(c.category), 'income')
        OR contains(lower(c.category), 'deposit') OR contains(lower(c.category), 'credit')
        OR contains(lower(c.category), 'bonus'), false)), 0) AS total_spent
    FROM cleaned c GROUP BY c.sheet_id) s
  JOIN accounts a ON a.account_id = s.account_id
  WHERE a.monthly_income IS NOT NULL AND a.monthly_income >= 0
),
cat_totals AS (
  SELECT sheet_id, category, sum(amount) AS total FROM kept WHERE category IS NOT NULL GROUP BY ALL
),
extremes AS (
  SELECT s.sheet_id,
    coalesce((SELECT category FROM cat_totals t WHERE t.sheet_id = s.sheet_id ORDER BY total DESC, category COLLATE "C" ASC LIMIT 1), 'N/A') AS highest_category,
    coalesce((SELECT category FROM cat_totals t WHERE t.sheet_id = s.sheet_id ORDER BY total ASC, category COLLATE "C" ASC LIMIT 1), 'N/A') AS lowest_category
  FROM summary s
),
targets AS (
  SELECT account_id, monthly_income, rate,
    CASE WHEN monthly_income IS NULL OR monthly_income < 0 THEN 'invalid_income'
         WHEN rate < 0 OR rate > 1 THEN 'invalid_rate' ELSE 'ok' END AS status
  FROM (SELECT account_id, monthly_income, CAST(coalesce(savings_rate, 0.2) AS DOUBLE) AS rate FROM accounts)
),
ok_targets AS (
  SELECT account_id,
    round_even(CAST(monthly_income AS DOUBLE) * rate * 100, 0) / 100 AS target_savings,
    round_even(greatest(CAST(monthly_income AS DOUBLE) - CAST(monthly_income AS DOUBLE) * rate, 0.0) * 100, 0) / 100 AS spendable_budget
  FROM targets WHERE status = 'ok'
),
spend AS (
  SELECT sheet_id, account_id, category, sum(abs(amount)) AS current_spend
  FROM marked WHERE is_expense GROUP BY sheet_id, account_id, category
),
plan0 AS (
  SELECT s.*, t.target_savings, t.spendable_budget,
    sum(s.current_spend) OVER (PARTITION BY s.sheet_id) AS total
  FROM spend s JOIN ok_targets t USING (account_id)
),
plan AS (
  SELECT sheet_id, account_id, category,
    round_even(CAST(current_spend AS DOUBLE) * 100, 0) / 100 AS current_spend,
    round_even(CASE WHEN total <= 1e-9 THEN 0.0
               ELSE spendable_budget * CAST(current_spend AS DOUBLE) / CAST(total AS DOUBLE) END * 100, 0) / 100 AS recommended_spend,
    target_savings, spendable_budget
  FROM plan0
),
plan_rows AS (
  SELECT sheet_id, account_id, category, current_spend, recommended_spend,
    round_even((recommended_spend - current_spend) * 100, 0) / 100 AS delta, target_savings, spendable_budget
  FROM plan
)
"""

CLEAN_EXPENSE_AMOUNTS = BUDGET_CTES + """
SELECT entry_id, sheet_id, account_id, category, amount_text, amount FROM cleaned
"""

EXCLUDE_INCOME_ENTRIES = BUDGET_CTES + """
SELECT entry_id, sheet_id, account_id, category, amount FROM kept
"""

DETECT_EXPENSES = BUDGET_CTES + """
SELECT entry_id, sheet_id, category, amount, is_expense, rule FROM marked
"""

BUDGET_SUMMARY = BUDGET_CTES + """
SELECT sheet_id, account_id, sheet_month, total_spent, income, savings, overspending FROM summary
"""

OVERSPENDING_SHEETS = BUDGET_CTES + """
SELECT sheet_id, account_id, total_spent, income, total_spent - income AS excess FROM summary WHERE overspending
"""

EXTREME_CATEGORIES = BUDGET_CTES + """
SELECT sheet_id, highest_category, lowest_category FROM extremes
"""

CATEGORY_SHARE = BUDGET_CTES + """
SELECT sheet_id, category, total,
  CASE WHEN sum(total) OVER (PARTITION BY sheet_id) = 0 THEN NULL
       ELSE CAST(total AS DOUBLE) * 100.0 / CAST(sum(total) OVER (PARTITION BY sheet_id) AS DOUBLE) END AS share_pct
FROM cat_totals
"""

CURRENT_SPEND = BUDGET_CTES + """
SELECT sheet_id, category, current_spend FROM spend
"""

BUDGET_TARGETS = BUDGET_CTES + """
SELECT t.account_id, t.monthly_income, t.rate, t.status, o.target_savings, o.spendable_budget
FROM targets t LEFT JOIN ok_targets o USING (account_id)
"""

BUDGET_PLAN = BUDGET_CTES + """
SELECT sheet_id, account_id, category, current_spend, recommended_spend, delta, target_savings, spendable_budget
FROM plan_rows
"""

RECONCILE_PLAN = BUDGET_CTES + """
SELECT sheet_id, max(target_savings) AS target_savings, max(spendable_budget) AS spendable_budget,
  count(*) AS categories, sum(recommended_spend) AS recommended_total,
  round_even((max(spendable_budget) - sum(recommended_spend)) * 100, 0) / 100 AS gap
FROM plan_rows GROUP BY sheet_id
"""

ACCOUNT_MONTH_BUDGET_PLAN = BUDGET_CTES + """
, month_spend AS (
  SELECT account_id, sheet_month, category, sum(abs(amount)) AS current_spend
  FROM marked WHERE is_expense GROUP BY account_id, sheet_month, category
), month_plan AS (
  SELECT s.*, t.target_savings, t.spendable_budget,
    sum(s.current_spend) OVER (PARTITION BY s.account_id, s.sheet_month) AS total
  FROM month_spend s JOIN ok_targets t USING (account_id)
), month_rounded AS (
  SELECT account_id, sheet_month, category,
    round_even(CAST(current_spend AS DOUBLE) * 100, 0) / 100 AS current_spend,
    round_even(CASE WHEN total <= 1e-9 THEN 0.0
               ELSE spendable_budget * CAST(current_spend AS DOUBLE) / CAST(total AS DOUBLE) END * 100, 0) / 100 AS recommended_spend,
    target_savings, spendable_budget
  FROM month_plan
)
SELECT account_id, sheet_month, category, current_spend, recommended_spend,
  round_even((recommended_spend - current_spend) * 100, 0) / 100 AS delta, target_savings, spendable_budget
FROM month_rounded
"""

BUDGET_PLANNER_REPORT = BUDGET_CTES + """
SELECT s.sheet_id, s.account_id, s.total_spent, s.savings, s.overspending,
  e.highest_category, e.lowest_category, t.target_savings, t.spendable_budget,
  CAST(coalesce(p.n, 0) AS BIGINT) AS planned_categories, coalesce(p.total, 0.0) AS recommended_total
FROM summary s
JOIN ok_targets t USING (account_id)
LEFT JOIN extremes e USING (sheet_id)
LEFT JOIN (SELECT sheet_id, count(*) AS n, sum(recommended_spend) AS total FROM plan_rows GROUP BY sheet_id) p USING (sheet_id)
"""

BUDGET_ADVICE = BUDGET_CTES + r"""
SELECT sheet_id, category,
  CASE WHEN delta < 0 THEN 'Reduce' WHEN delta > 0 THEN 'Increase' ELSE 'Keep' END || ' '
  || array_to_string(list_transform(regexp_extract_all(coalesce(category, ''), '\PL*\pL*'),
       lambda p: regexp_extract(p, '^\PL*') || upper(substr(regexp_replace(p, '^\PL*', ''), 1, 1))
                 || lower(substr(regexp_replace(p, '^\PL*', ''), 2))), '')
  || ' spending to ~' || format('{:,.2f}', recommended_spend)
  || ' (delta ' || format('{:,.2f}', delta + 0.0) || ')' AS advice
FROM plan_rows
"""
