-- Reference SQL (DuckDB dialect) for best_restaurant_per_cuisine, over the raw tables as views.
WITH flat AS (
  SELECT * FROM business
  WHERE list_contains(categories, 'Restaurants') AND list_has_any(categories, ['Sandwiches', 'Fast Food', 'Nightlife', 'Pizza', 'Bars', 'Mexican', 'Food', 'American (Traditional)', 'Burgers', 'Chinese', 'Italian', 'American (New)', 'Breakfast & Brunch', 'Thai', 'Indian', 'Sushi Bars', 'Korean', 'Mediterranean', 'Japanese', 'Seafood', 'Middle Eastern', 'Pakistani', 'Barbeque', 'Vietnamese', 'Asian Fusion', 'Diners', 'Greek', 'Vegetarian'])
    AND len(attributes) > 0
    AND len(list_filter(hours, lambda h: regexp_matches(h, '^(\S+) (\d{1,2}):(\d{1,2})-(\d{1,2}):(\d{1,2})$'))) > 0
), cuisines AS (
  SELECT business_id, unnest(list_distinct(list_filter(categories, lambda c: list_contains(['American (New)', 'American (Traditional)', 'Asian Fusion', 'Burgers', 'Chinese', 'Greek', 'Indian', 'Italian', 'Japanese', 'Korean', 'Mediterranean', 'Mexican', 'Middle Eastern', 'Pakistani', 'Pizza', 'Sandwiches', 'Seafood', 'Sushi Bars', 'Thai', 'Vegetarian', 'Vietnamese'], c)))) AS cuisine,
         name, city, stars, review_count
  FROM flat WHERE review_count > 200
), m AS (
  SELECT cuisine, max(stars) AS ms FROM cuisines GROUP BY cuisine
), t AS (
  SELECT c.* FROM cuisines c JOIN m ON c.cuisine = m.cuisine AND c.stars = m.ms
), r AS (
  SELECT *, rank() OVER (PARTITION BY cuisine ORDER BY review_count DESC)
            + (count(*) OVER (PARTITION BY cuisine, review_count) - 1) / 2.0 AS avg_rank
  FROM t
)
SELECT cuisine, business_id, name, city, stars AS max_stars, review_count FROM r WHERE avg_rank = 1
