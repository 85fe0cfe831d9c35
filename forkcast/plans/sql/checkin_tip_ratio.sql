-- Reference SQL (DuckDB dialect) for checkin_tip_ratio, over the raw tables as views.
WITH slots AS (
  SELECT row_number() OVER () AS r, business_id, time FROM (SELECT DISTINCT * FROM checkins)
), totals AS (
  SELECT business_id, CASE WHEN time IS NOT NULL THEN coalesce(list_sum(list_transform(time, lambda t: TRY_CAST(regexp_extract(t, ':([+-]?[0-9]+)$', 1) AS DOUBLE))), 0) END AS n,
         time IS NULL OR len(list_filter(time, lambda t: t IS NULL OR NOT regexp_matches(t, ':[+-]?[0-9]+$'))) > 0 AS unknown
  FROM slots
), per AS (
  SELECT business_id, sum(n) AS n, bool_or(unknown) AS unknown FROM totals GROUP BY business_id
), many AS (
  SELECT business_id, count(*) AS num_tips FROM tips GROUP BY business_id HAVING count(*) > 10
)
SELECT business_id, name, city, num_tips, coalesce(n, 0.0) AS num_checkins, CASE WHEN n <> 0 THEN num_tips / n END AS tips_per_checkin
FROM many JOIN business USING (business_id) LEFT JOIN per USING (business_id)
WHERE NOT coalesce(unknown, false) AND coalesce(n, 0) < num_tips
