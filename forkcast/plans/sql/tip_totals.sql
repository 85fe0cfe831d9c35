-- Reference SQL (DuckDB dialect) for tip_totals, over the raw tables as views.
WITH tip_totals AS (
  SELECT business_id,
         CASE WHEN count(*) FILTER (WHERE likes IS NULL) > 0 THEN NULL ELSE CAST(sum(likes) AS DOUBLE) END AS total_num_tip_likes,
         count(*) AS total_num_tips
  FROM tips GROUP BY business_id
)
SELECT * FROM tip_totals
