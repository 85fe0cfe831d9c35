-- Reference SQL (DuckDB dialect) for restaurant_tips, over the raw tables as views.
WITH rtips AS (
  SELECT business_id, user_id, text, likes,
         CASE WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
              THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS tip_date
  FROM tips
  WHERE business_id IN (SELECT business_id FROM business WHERE list_contains(categories, 'Restaurants'))
), rt AS (
  SELECT *, CAST(year(tip_date) AS INTEGER) AS year FROM rtips
)
SELECT business_id, user_id, text, likes, tip_date, CAST(year(tip_date) AS INTEGER) AS year FROM rtips
