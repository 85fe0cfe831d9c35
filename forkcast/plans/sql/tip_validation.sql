-- Reference SQL (DuckDB dialect) for tip_validation, over the raw tables as views.
WITH t AS (
  SELECT tips.*, business_id IN (SELECT business_id FROM business) AS known,
         CASE WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
              THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS d
  FROM tips
)
SELECT business_id, user_id, date, 'bad_date' AS reason FROM t WHERE d IS NULL
UNION ALL SELECT business_id, user_id, date, 'empty_text' FROM t WHERE text IS NULL OR regexp_matches(text, '^\s*$')
UNION ALL SELECT business_id, user_id, date, 'unknown_business' FROM t WHERE NOT known
UNION ALL SELECT business_id, user_id, date, 'null_likes' FROM t WHERE likes IS NULL
