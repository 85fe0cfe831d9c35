-- Reference SQL (DuckDB dialect) for reviewer_tip_bursts, over the raw tables as views.
WITH one AS (
  SELECT DISTINCT tip_id, user_id, business_id, tip_date, text FROM tip_log
)
SELECT user_id, tip_date, count(DISTINCT business_id) AS n_restaurants, count(*) AS n_tips, count(DISTINCT text) AS n_texts
FROM one
WHERE tip_date IS NOT NULL
  AND business_id IN (SELECT business_id FROM business WHERE list_contains(categories, 'Restaurants'))
GROUP BY user_id, tip_date HAVING count(DISTINCT business_id) > 10
