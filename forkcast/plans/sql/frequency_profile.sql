-- Reference SQL (DuckDB dialect) for frequency_profile, over the raw tables as views.
WITH flat AS (
  SELECT * FROM business
  WHERE list_contains(categories, 'Restaurants') AND list_has_any(categories, ['Sandwiches', 'Fast Food', 'Nightlife', 'Pizza', 'Bars', 'Mexican', 'Food', 'American (Traditional)', 'Burgers', 'Chinese', 'Italian', 'American (New)', 'Breakfast & Brunch', 'Thai', 'Indian', 'Sushi Bars', 'Korean', 'Mediterranean', 'Japanese', 'Seafood', 'Middle Eastern', 'Pakistani', 'Barbeque', 'Vietnamese', 'Asian Fusion', 'Diners', 'Greek', 'Vegetarian'])
    AND len(attributes) > 0
    AND len(list_filter(hours, lambda h: regexp_matches(h, '^(\S+) (\d{1,2}):(\d{1,2})-(\d{1,2}):(\d{1,2})$'))) > 0
), long AS (
  SELECT 'stars' AS column_name, CAST(stars AS VARCHAR) AS value FROM flat
  UNION ALL SELECT 'is_open', CAST(is_open AS VARCHAR) FROM flat
  UNION ALL SELECT 'state', state FROM flat
  UNION ALL SELECT 'city', city FROM flat
)
SELECT column_name, value, count(*) AS n, 100.0 * count(*) / (SELECT count(*) FROM flat) AS percent
FROM long GROUP BY column_name, value
