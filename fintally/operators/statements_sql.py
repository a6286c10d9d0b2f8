"""Reference SQL (DuckDB dialect) for the statement loader and its reports.

Each constant is a complete query over views named after the tables
(``statement_uploads``, ``statement_lines``). Tests run them in DuckDB and
compare with the Spark jobs; they are an independent statement of the
results, written without the Spark code paths.
"""

# Shared CTEs: upload roles, current lines of accepted uploads with raw cells,
# parsed cells and normalised lines.
LOADER_CTES = r"""
WITH named AS (
  SELECT upload_id, account_id,
         list_transform(string_split(header_line, ','),
                        lambda n: lower(regexp_replace(n, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'))) AS names
  FROM statement_uploads
),
positioned AS (
  SELECT *, range(1, len(names) + 1) AS idx FROM named
),
roles0 AS (
  SELECT upload_id, account_id, names, idx,
    coalesce(list_min(list_filter(idx, lambda i: names[i] = 'date')),
             list_min(list_filter(idx, lambda i: names[i] IN ('date', 'date/time', 'txn_date', 'transaction_date', 'timestamp', 'time')))) AS date_field,
    coalesce(list_min(list_filter(idx, lambda i: names[i] = 'description')),
             list_min(list_filter(idx, lambda i: names[i] IN ('description', 'desc', 'narration', 'details', 'memo', 'mode', 'merchant', 'sub category')))) AS description_field,
    coalesce(list_min(list_filter(idx, lambda i: names[i] = 'amount')),
             list_min(list_filter(idx, lambda i: names[i] IN ('amount', 'amt', 'money', 'value', 'debit', 'credit', 'income/expense')))) AS amount_field
  FROM positioned
),
roles AS (
  SELECT upload_id, account_id, names, date_field, description_field, amount_field,
    list_min(list_filter(idx, lambda i: names[i] = 'category' AND i IS DISTINCT FROM date_field AND i IS DISTINCT FROM description_field AND i IS DISTINCT FROM amount_field)) AS category_field,
    list_min(list_filter(idx, lambda i: names[i] = 'mode' AND i IS DISTINCT FROM date_field AND i IS DISTINCT FROM description_field AND i IS DISTINCT FROM amount_field)) AS mode_field,
    list_min(list_filter(idx, lambda i: names[i] = 'sub category' AND i IS DISTINCT FROM date_field AND i IS DISTINCT FROM description_field AND i IS DISTINCT FROM amount_field)) AS sub_category_field,
    list_min(list_filter(idx, lambda i: names[i] = 'income/expense' AND i IS DISTINCT FROM date_field AND i IS DISTINCT FROM description_field AND i IS DISTINCT FROM amount_field)) AS direction_field,
    CASE WHEN date_field IS NULL OR amount_field IS NULL THEN 'rejected'
         WHEN description_field IS NULL THEN 'no_description' ELSE 'ok' END AS status
  FROM roles0
),
latest AS (
  SELECT * FROM (
    SELECT l.*, row_number() OVER (PARTITION BY l.line_id ORDER BY l.received_at DESC) AS rn
    FROM statement_lines l) WHERE rn = 1
),
cells AS (
  SELECT l.line_id, l.upload_id, l.account_id, l.line_no, r.status,
    [l.field_1, l.field_2, l.field_3, l.field_4, l.field_5] AS f,
    r.date_field, r.amount_field, r.description_field, r.category_field, r.mode_field,
    r.sub_category_field, r.direction_field
  FROM latest l JOIN roles r ON l.upload_id = r.upload_id
  WHERE r.status <> 'rejected'
),
raw AS (
  SELECT line_id, upload_id, account_id, line_no, amount_field, category_field,
    CASE WHEN date_field BETWEEN 1 AND 5 THEN f[date_field] END AS date_text,
    CASE WHEN amount_field BETWEEN 1 AND 5 THEN f[amount_field] END AS amount_text,
    CASE WHEN description_field BETWEEN 1 AND 5 THEN f[description_field] END AS description_text,
    CASE WHEN category_field BETWEEN 1 AND 5 THEN f[category_field] END AS category_text,
    CASE WHEN mode_field BETWEEN 1 AND 5 THEN f[mode_field] END AS mode_text,
    CASE WHEN sub_category_field BETWEEN 1 AND 5 THEN f[sub_category_field] END AS sub_category_text,
    CASE WHEN direction_field BETWEEN 1 AND 5 THEN f[direction_field] END AS direction_text
  FROM cells
),
unmissing AS (
  SELECT *,
    CASE WHEN date_text IN ('', 'NA', 'N/A', 'n/a', 'null', 'NULL', 'NaN', 'nan', 'None', '<NA>') THEN NULL ELSE date_text END AS d0,
    CASE WHEN amount_text IN ('', 'NA', 'N/A', 'n/a', 'null', 'NULL', 'NaN', 'nan', 'None', '<NA>') THEN NULL ELSE amount_text END AS a0
  FROM raw
),
stripped AS (
  SELECT *,
    regexp_replace(d0, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS dt,
    regexp_replace(a0, '[^0-9.\-]', '', 'g') AS ak
  FROM unmissing
),
parsed AS (
  SELECT *,
    CASE
      WHEN regexp_full_match(dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
        THEN try_strptime(dt || ' 00:00:00', '%Y-%m-%d %H:%M:%S')
      WHEN regexp_full_match(dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-5][0-9]')
        THEN try_strptime(substr(dt, 1, 10) || ' ' || substr(dt, 12), '%Y-%m-%d %H:%M:%S')
      WHEN regexp_full_match(dt, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
        THEN try_strptime(substr(dt, 7, 4) || '-' || substr(dt, 1, 2) || '-' || substr(dt, 4, 2) || ' 00:00:00', '%Y-%m-%d %H:%M:%S')
      WHEN regexp_full_match(dt, '[0-9]{2}-[A-Za-z]{3}-[0-9]{4}')
           AND list_position(['jan', 'feb', 'mar', 'apr', 'may', 'jun', 'jul', 'aug', 'sep', 'oct', 'nov', 'dec'], lower(substr(dt, 4, 3))) IS NOT NULL
        THEN try_strptime(substr(dt, 8, 4) || '-'
               || lpad(CAST(list_position(['jan', 'feb', 'mar', 'apr', 'may', 'jun', 'jul', 'aug', 'sep', 'oct', 'nov', 'dec'], lower(substr(dt, 4, 3))) AS VARCHAR), 2, '0')
               || '-' || substr(dt, 1, 2) || ' 00:00:00', '%Y-%m-%d %H:%M:%S')
    END AS txn_ts,
    CASE WHEN regexp_full_match(ak, '-?[0-9]{0,14}(\.[0-9]*)?') AND regexp_matches(ak, '[0-9]')
         THEN try_cast(ak AS DECIMAL(18,4)) END AS amount
  FROM stripped
),
normalized AS (
  SELECT line_id, upload_id, account_id, line_no, txn_ts, amount,
    coalesce(CASE WHEN description_text IN ('', 'NA', 'N/A', 'n/a', 'null', 'NULL', 'NaN', 'nan', 'None', '<NA>') THEN NULL ELSE description_text END, '') AS description,
    category_field,
    CASE WHEN category_text IN ('', 'NA', 'N/A', 'n/a', 'null', 'NULL', 'NaN', 'nan', 'None', '<NA>') THEN NULL ELSE category_text END AS category,
    CASE WHEN mode_text IN ('', 'NA', 'N/A', 'n/a', 'null', 'NULL', 'NaN', 'nan', 'None', '<NA>') THEN NULL ELSE mode_text END AS mode,
    CASE WHEN sub_category_text IN ('', 'NA', 'N/A', 'n/a', 'null', 'NULL', 'NaN', 'nan', 'None', '<NA>') THEN NULL ELSE sub_category_text END AS sub_category,
    CASE WHEN direction_text IN ('', 'NA', 'N/A', 'n/a', 'null', 'NULL', 'NaN', 'nan', 'None', '<NA>') THEN NULL ELSE direction_text END AS direction
  FROM parsed
  WHERE txn_ts IS NOT NULL AND amount IS NOT NULL
),
lines AS (
  SELECT line_id, upload_id, account_id, line_no, CAST(txn_ts AS TIMESTAMP) AS txn_ts, amount, description,
    lower(regexp_replace(description, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g')) AS description_clean,
    abs(amount) AS amount_abs, amount > 0 AS is_credit,
    dayname(txn_ts) AS day_of_week, CAST(month(txn_ts) AS INTEGER) AS month, CAST(year(txn_ts) AS INTEGER) AS year,
    category, mode, sub_category, direction, category_field
  FROM normalized
),
merchants AS (
  SELECT *, coalesce(array_to_string(regexp_extract_all(regexp_replace(description, '\([^)]*\)', '', 'g'), '[A-Za-z&]{2,}')[1:4], ' '), '') AS merchant
  FROM lines
),
labelled AS (
  SELECT *,
    CASE
      WHEN contains(description_clean, 'starbucks') OR contains(lower(merchant), 'starbucks')
        OR contains(description_clean, 'restaurant') OR contains(lower(merchant), 'restaurant')
        OR contains(description_clean, 'cafe') OR contains(lower(merchant), 'cafe')
        OR contains(description_clean, 'mcdonald') OR contains(lower(merchant), 'mcdonald')
        OR contains(description_clean, 'burger') OR contains(lower(merchant), 'burger')
        OR contains(description_clean, 'kfc') OR contains(lower(merchant), 'kfc')
        OR contains(description_clean, 'pizza') OR contains(lower(merchant), 'pizza') THEN 'food'
      WHEN contains(description_clean, 'supermarket') OR contains(lower(merchant), 'supermarket')
        OR contains(description_clean, 'grocery') OR contains(lower(merchant), 'grocery')
        OR contains(description_clean, 'walmart') OR contains(lower(merchant), 'walmart')
        OR contains(description_clean, 'aldi') OR contains(lower(merchant), 'aldi')
        OR contains(description_clean, 'lidl') OR contains(lower(merchant), 'lidl') THEN 'groceries'
      WHEN contains(description_clean, 'uber') OR contains(lower(merchant), 'uber')
        OR contains(description_clean, 'lyft') OR contains(lower(merchant), 'lyft')
        OR contains(description_clean, 'airbnb') OR contains(lower(merchant), 'airbnb')
        OR contains(description_clean, 'delta') OR contains(lower(merchant), 'delta')
        OR contains(description_clean, 'indigo') OR contains(lower(merchant), 'indigo')
        OR contains(description_clean, 'train') OR contains(lower(merchant), 'train')
        OR contains(description_clean, 'hotel') OR contains(lower(merchant), 'hotel') THEN 'travel'
      WHEN contains(description_clean, 'electric') OR contains(lower(merchant), 'electric')
        OR contains(description_clean, 'gas') OR contains(lower(merchant), 'gas')
        OR contains(description_clean, 'water') OR contains(lower(merchant), 'water')
        OR contains(description_clean, 'phone') OR contains(lower(merchant), 'phone')
        OR contains(description_clean, 'internet') OR contains(lower(merchant), 'internet')
        OR contains(description_clean, 'netflix') OR contains(lower(merchant), 'netflix')
        OR contains(description_clean, 'spotify') OR contains(lower(merchant), 'spotify') THEN 'bills'
      WHEN contains(description_clean, 'payroll') OR contains(lower(merchant), 'payroll')
        OR contains(description_clean, 'salary') OR contains(lower(merchant), 'salary')
        OR contains(description_clean, 'deposit') OR contains(lower(merchant), 'deposit')
        OR contains(description_clean, 'employer') OR contains(lower(merchant), 'employer') THEN 'salary'
      WHEN contains(description_clean, 'transfer') OR contains(lower(merchant), 'transfer')
        OR contains(description_clean, 'upi') OR contains(lower(merchant), 'upi')
        OR contains(description_clean, 'zelle') OR contains(lower(merchant), 'zelle') THEN 'transfer'
      WHEN contains(description_clean, 'amazon') OR contains(lower(merchant), 'amazon')
        OR contains(description_clean, 'flipkart') OR contains(lower(merchant), 'flipkart')
        OR contains(description_clean, 'macy') OR contains(lower(merchant), 'macy')
        OR contains(description_clean, 'zara') OR contains(lower(merchant), 'zara')
        OR contains(description_clean, 'store') OR contains(lower(merchant), 'store') THEN 'shopping'
      WHEN contains(description_clean, 'movie') OR contains(lower(merchant), 'movie')
        OR contains(description_clean, 'cinema') OR contains(lower(merchant), 'cinema')
        OR contains(description_clean, 'concert') OR contains(lower(merchant), 'concert')
        OR contains(description_clean, 'stadium') OR contains(lower(merchant), 'stadium') THEN 'entertainment'
      ELSE 'other'
    END AS keyword_category
  FROM merchants
)
"""

UPLOAD_ROLES = LOADER_CTES + """
SELECT upload_id, CAST(date_field AS INTEGER) AS date_field, CAST(description_field AS INTEGER) AS description_field,
       CAST(amount_field AS INTEGER) AS amount_field, CAST(category_field AS INTEGER) AS category_field,
       CAST(mode_field AS INTEGER) AS mode_field, CAST(sub_category_field AS INTEGER) AS sub_category_field,
       CAST(direction_field AS INTEGER) AS direction_field, status
FROM roles
"""

NORMALIZED_LINES = LOADER_CTES + """
SELECT line_id, upload_id, account_id, line_no, txn_ts, amount, description, description_clean,
       amount_abs, is_credit, day_of_week, month, year, category, mode, sub_category, direction
FROM lines
"""

PARSED_AMOUNTS = LOADER_CTES + """
SELECT line_id, amount_text, amount FROM parsed WHERE amount_field IS NOT NULL
"""

PARSED_DATES = LOADER_CTES + """
SELECT line_id, date_text, CAST(txn_ts AS TIMESTAMP) AS txn_ts FROM parsed
"""

QUARANTINED_LINES = LOADER_CTES + """
SELECT line_id, upload_id, account_id,
  CASE WHEN txn_ts IS NULL AND amount IS NULL THEN 'bad_date_and_amount'
       WHEN txn_ts IS NULL THEN 'bad_date' ELSE 'bad_amount' END AS reason,
  d0 AS date_text, a0 AS amount_text
FROM parsed WHERE txn_ts IS NULL OR amount IS NULL
"""

LINE_QUALITY = LOADER_CTES + """
, delivered AS (
  SELECT upload_id, count(*) AS rows_delivered, count(DISTINCT line_id) AS distinct_lines,
         count(*) - count(DISTINCT (line_id, received_at)) AS exact_repeats
  FROM statement_lines GROUP BY upload_id
),
corrected AS (
  SELECT upload_id, count(*) AS corrected_lines FROM (
    SELECT upload_id, line_id FROM statement_lines GROUP BY upload_id, line_id
    HAVING count(DISTINCT received_at) > 1) GROUP BY upload_id
),
outcome AS (
  SELECT upload_id, count(*) FILTER (WHERE txn_ts IS NULL) AS bad_date,
         count(*) FILTER (WHERE amount IS NULL) AS bad_amount,
         count(*) FILTER (WHERE txn_ts IS NOT NULL AND amount IS NOT NULL) AS kept
  FROM parsed GROUP BY upload_id
)
SELECT r.upload_id, r.status,
  CAST(coalesce(d.rows_delivered, 0) AS BIGINT) AS rows_delivered,
  CAST(coalesce(d.distinct_lines, 0) AS BIGINT) AS distinct_lines,
  CAST(coalesce(d.exact_repeats, 0) AS BIGINT) AS exact_repeats,
  CAST(coalesce(c.corrected_lines, 0) AS BIGINT) AS corrected_lines,
  CAST(coalesce(o.bad_date, 0) AS BIGINT) AS bad_date,
  CAST(coalesce(o.bad_amount, 0) AS BIGINT) AS bad_amount,
  CAST(coalesce(o.kept, 0) AS BIGINT) AS kept
FROM roles r LEFT JOIN delivered d USING (upload_id) LEFT JOIN corrected c USING (upload_id)
LEFT JOIN outcome o USING (upload_id)
"""

ROW_RECONCILIATION = """
SELECT u.upload_id, u.account_id, u.declared_rows,
  CAST(coalesce(a.received, 0) AS BIGINT) AS received_lines, a.max_line_no,
  CASE WHEN u.declared_rows IS NULL THEN NULL ELSE u.declared_rows = coalesce(a.received, 0) END AS matches,
  CAST(u.declared_rows AS BIGINT) - coalesce(a.received, 0) AS missing_lines
FROM statement_uploads u LEFT JOIN (
  SELECT upload_id, count(DISTINCT line_id) AS received, max(line_no) AS max_line_no
  FROM statement_lines GROUP BY upload_id) a USING (upload_id)
"""

STATEMENT_PREVIEW = LOADER_CTES + """
SELECT line_id, upload_id, line_no, txn_ts, description, amount FROM (
  SELECT *, row_number() OVER (PARTITION BY upload_id ORDER BY line_no, line_id) AS n FROM lines)
WHERE n <= 50
"""

MERGED_DESCRIPTIONS = LOADER_CTES + """
SELECT p.line_id,
  coalesce(CASE WHEN p.description_text IN ('', 'NA', 'N/A', 'n/a', 'null', 'NULL', 'NaN', 'nan', 'None', '<NA>') THEN NULL ELSE p.description_text END, '')
  || coalesce(' ' || CASE WHEN p.mode_text IN ('', 'NA', 'N/A', 'n/a', 'null', 'NULL', 'NaN', 'nan', 'None', '<NA>') THEN NULL ELSE p.mode_text END, '')
  || coalesce(' ' || CASE WHEN p.sub_category_text IN ('', 'NA', 'N/A', 'n/a', 'null', 'NULL', 'NaN', 'nan', 'None', '<NA>') THEN NULL ELSE p.sub_category_text END, '')
  AS merged_description
FROM parsed p WHERE p.txn_ts IS NOT NULL AND p.amount IS NOT NULL
"""

MERCHANTS = LOADER_CTES + """
SELECT line_id, merchant FROM merchants
"""

KEYWORD_LABELS = LOADER_CTES + """
SELECT line_id, keyword_category FROM labelled
"""

UPSERTED_LINES = """
SELECT line_id, upload_id, account_id, line_no, field_1, field_2, field_3, field_4, field_5, received_at
FROM (SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY received_at DESC) AS rn FROM statement_lines)
WHERE rn = 1
"""

LABELLED_CURRENT_LINES = LOADER_CTES + """
SELECT line_id, account_id, txn_ts, amount, merchant, keyword_category FROM labelled
"""
