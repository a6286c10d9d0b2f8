"""Reference SQL (DuckDB dialect) for the categorizer's deterministic tables.

Built on the loader CTEs; ``category_field`` is the upload's category column
position, null when the upload has none.
"""

from fintally.operators.statements_sql import LOADER_CTES

LABEL_CTES = LOADER_CTES + r"""
, trained AS (
  SELECT *,
    CASE WHEN category_field IS NOT NULL
         THEN lower(regexp_replace(category, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'))
         ELSE keyword_category END AS label,
    CASE WHEN (SELECT bool_or(description_clean <> '') FROM labelled) THEN description_clean
         ELSE 'transaction' END AS text
  FROM labelled
)
"""

TRAINING_LABELS = LABEL_CTES + """
SELECT line_id, label, text FROM trained
"""

CATEGORIZER_INPUTS = LABEL_CTES + """
SELECT line_id, text, amount_abs, day_of_week, mode, sub_category, direction FROM trained
"""

STANDARDIZED_AMOUNTS = LABEL_CTES + """
, fit AS (
  SELECT avg(CAST(amount_abs AS DOUBLE)) AS m, stddev_pop(CAST(amount_abs AS DOUBLE)) AS s
  FROM trained WHERE label IS NOT NULL
)
SELECT line_id,
  CASE WHEN fit.s = 0 OR fit.s IS NULL THEN CAST(amount_abs AS DOUBLE) - coalesce(fit.m, 0)
       ELSE (CAST(amount_abs AS DOUBLE) - fit.m) / fit.s END AS amount_scaled
FROM trained, fit
"""

ONE_HOT_POSITIONS = LABEL_CTES + """
, long AS (
  SELECT line_id, label IS NOT NULL AS fit, 'day_of_week' AS input, day_of_week AS value FROM trained
  UNION ALL SELECT line_id, label IS NOT NULL, 'mode', mode FROM trained
  UNION ALL SELECT line_id, label IS NOT NULL, 'sub_category', sub_category FROM trained
  UNION ALL SELECT line_id, label IS NOT NULL, 'direction', direction FROM trained
),
vocab AS (
  SELECT input, value,
    CAST(row_number() OVER (PARTITION BY input ORDER BY value ASC NULLS LAST) - 1 AS INTEGER) AS slot,
    CAST(count(*) OVER (PARTITION BY input) AS INTEGER) AS width
  FROM (SELECT DISTINCT input, value FROM long WHERE fit)
)
SELECT l.line_id, l.input, v.slot,
  coalesce((SELECT max(width) FROM vocab w WHERE w.input = l.input), 0) AS width
FROM long l LEFT JOIN vocab v ON v.input = l.input AND v.value IS NOT DISTINCT FROM l.value
"""

KEYWORD_LABEL_REPORT = LABEL_CTES + """
, pairs AS (
  SELECT label AS truth, keyword_category AS prediction FROM trained
  WHERE category_field IS NOT NULL AND label IS NOT NULL
),
classes AS (SELECT truth AS label FROM pairs UNION SELECT prediction FROM pairs),
per AS (
  SELECT c.label,
    (SELECT count(*) FROM pairs p WHERE p.truth = c.label) AS support,
    (SELECT count(*) FROM pairs p WHERE p.prediction = c.label) AS predicted,
    (SELECT count(*) FROM pairs p WHERE p.truth = c.label AND p.prediction = c.label) AS correct
  FROM classes c
),
scores AS (
  SELECT label, support,
    CASE WHEN predicted = 0 THEN 0.0 ELSE correct / predicted END AS precision,
    CASE WHEN support = 0 THEN 0.0 ELSE correct / support END AS recall, correct
  FROM per
),
f AS (
  SELECT *, CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1
  FROM scores
),
tot AS (SELECT sum(support) AS n, sum(correct) AS ok FROM f)
SELECT label, precision, recall, f1, CAST(support AS BIGINT) AS support FROM f
UNION ALL SELECT 'accuracy', ok / n, ok / n, ok / n, CAST(n AS BIGINT) FROM tot WHERE n > 0
UNION ALL SELECT 'macro avg', avg(precision), avg(recall), avg(f1), CAST((SELECT n FROM tot) AS BIGINT) FROM f
  HAVING (SELECT n FROM tot) > 0
UNION ALL SELECT 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
  sum(f1 * support) / sum(support), CAST(sum(support) AS BIGINT) FROM f HAVING sum(support) > 0
"""
