-- Reference SQL (DuckDB dialect) for city_cuisine_share, over the raw tables as views.
WITH flat AS (
  SELECT * FROM business
  WHERE list_contains(categories, 'Restaurants') AND list_has_any(categories, ['Sandwiches', 'Fast Food', 'Nightlife', 'Pizza', 'Bars', 'Mexican', 'Food', 'American (Traditional)', 'Burgers', 'Chinese', 'Italian', 'American (New)', 'Breakfast & Brunch', 'Thai', 'Indian', 'Sushi Bars', 'Korean', 'Mediterranean', 'Japanese', 'Seafood', 'Middle Eastern', 'Pakistani', 'Barbeque', 'Vietnamese', 'Asian Fusion', 'Diners', 'Greek', 'Vegetarian'])
    AND len(attributes) > 0
    AND len(list_filter(hours, lambda h: regexp_matches(h, '^(\S+) (\d{1,2}):(\d{1,2})-(\d{1,2}):(\d{1,2})$'))) > 0
), cuisines AS (
  SELECT business_id, unnest(list_distinct(list_filter(categories, lambda c: list_contains(['American (New)', 'American (Traditional)', 'Asian Fusion', 'Burgers', 'Chinese', 'Greek', 'Indian', 'Italian', 'Japanese', 'Korean', 'Mediterranean', 'Mexican', 'Middle Eastern', 'Pakistani', 'Pizza', 'Sandwiches', 'Seafood', 'Sushi Bars', 'Thai', 'Vegetarian', 'Vietnamese'], c)))) AS cuisine,
         name, city, stars, review_count
  FROM flat WHERE review_count > 200
), per AS (
  SELECT city, cuisine, sum(review_count) AS cuisine_reviews FROM cuisines
  WHERE city IN ('Las Vegas', 'Phoenix', 'Toronto', 'Tempe', 'Pittsburgh', 'Cleveland', 'Scottsdale', 'Charlotte', 'Henderson') GROUP BY city, cuisine
)
SELECT city, cuisine, CAST(sum(cuisine_reviews) OVER (PARTITION BY city) AS BIGINT) AS total_reviews,
       CAST(cuisine_reviews AS BIGINT) AS cuisine_reviews,
       cuisine_reviews / sum(cuisine_reviews) OVER (PARTITION BY city) AS share,
       CASE WHEN row_number() OVER (PARTITION BY city ORDER BY cuisine_reviews DESC, cuisine) = 1
            THEN cuisine ELSE '' END AS top_cuisine
FROM per
