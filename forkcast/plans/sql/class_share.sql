-- Reference SQL (DuckDB dialect) for class_share, over the raw tables as views.
WITH flat AS (
  SELECT * FROM business
  WHERE list_contains(categories, 'Restaurants') AND list_has_any(categories, ['Sandwiches', 'Fast Food', 'Nightlife', 'Pizza', 'Bars', 'Mexican', 'Food', 'American (Traditional)', 'Burgers', 'Chinese', 'Italian', 'American (New)', 'Breakfast & Brunch', 'Thai', 'Indian', 'Sushi Bars', 'Korean', 'Mediterranean', 'Japanese', 'Seafood', 'Middle Eastern', 'Pakistani', 'Barbeque', 'Vietnamese', 'Asian Fusion', 'Diners', 'Greek', 'Vegetarian'])
    AND len(attributes) > 0
    AND len(list_filter(hours, lambda h: regexp_matches(h, '^(\S+) (\d{1,2}):(\d{1,2})-(\d{1,2}):(\d{1,2})$'))) > 0
), lv AS (SELECT * FROM flat WHERE city = 'Las Vegas'), l AS (SELECT CASE WHEN stars >= 4.0 THEN 'high' WHEN stars < 4.0 THEN 'low' END AS label FROM lv)
SELECT label, count(*) AS n, 100.0 * count(*) / (SELECT count(*) FROM l) AS percent FROM l GROUP BY label
