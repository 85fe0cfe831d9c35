-- Reference SQL (DuckDB dialect) for tip_spree_stream, over the raw tables as views.
WITH feed AS (
  SELECT DISTINCT tip_id, user_id, business_id, tip_time FROM tip_feed
  WHERE business_id IN (SELECT business_id FROM business WHERE list_contains(categories, 'Restaurants'))
), begins AS (
  SELECT *, coalesce(tip_time - lag(tip_time) OVER (PARTITION BY user_id ORDER BY tip_time) > INTERVAL 60 MINUTES, true) AS first FROM feed
), runs AS (
  SELECT *, count(*) FILTER (WHERE first) OVER (PARTITION BY user_id ORDER BY tip_time ROWS UNBOUNDED PRECEDING) AS run FROM begins
)
SELECT user_id, min(tip_time) AS start_time, max(tip_time) AS end_time, count(DISTINCT business_id) AS n_restaurants, count(*) AS n_tips
FROM runs GROUP BY user_id, run HAVING count(DISTINCT business_id) > 10
