-- Reference SQL (DuckDB dialect) for opening_hours_resolved, over the raw tables as views.
WITH hp AS (
  SELECT business_id, h FROM (SELECT business_id, unnest(hours) AS h FROM business WHERE list_contains(categories, 'Restaurants') AND list_has_any(categories, ['Sandwiches', 'Fast Food', 'Nightlife', 'Pizza', 'Bars', 'Mexican', 'Food', 'American (Traditional)', 'Burgers', 'Chinese', 'Italian', 'American (New)', 'Breakfast & Brunch', 'Thai', 'Indian', 'Sushi Bars', 'Korean', 'Mediterranean', 'Japanese', 'Seafood', 'Middle Eastern', 'Pakistani', 'Barbeque', 'Vietnamese', 'Asian Fusion', 'Diners', 'Greek', 'Vegetarian']))
  WHERE regexp_matches(h, '^(\S+) (\d{1,2}):(\d{1,2})-(\d{1,2}):(\d{1,2})$')
), parsed AS (
  SELECT business_id, regexp_extract(h, '^(\S+) (\d{1,2}):(\d{1,2})-(\d{1,2}):(\d{1,2})$', 1) AS day,
         CAST(regexp_extract(h, '^(\S+) (\d{1,2}):(\d{1,2})-(\d{1,2}):(\d{1,2})$', 2) AS INTEGER) * 60 + CAST(regexp_extract(h, '^(\S+) (\d{1,2}):(\d{1,2})-(\d{1,2}):(\d{1,2})$', 3) AS INTEGER) AS o,
         CAST(regexp_extract(h, '^(\S+) (\d{1,2}):(\d{1,2})-(\d{1,2}):(\d{1,2})$', 4) AS INTEGER) * 60 + CAST(regexp_extract(h, '^(\S+) (\d{1,2}):(\d{1,2})-(\d{1,2}):(\d{1,2})$', 5) AS INTEGER) AS c,
         regexp_extract(h, '^(\S+) (\d{1,2}):(\d{1,2})-(\d{1,2}):(\d{1,2})$', 2) || ':' || regexp_extract(h, '^(\S+) (\d{1,2}):(\d{1,2})-(\d{1,2}):(\d{1,2})$', 3) AS ot,
         regexp_extract(h, '^(\S+) (\d{1,2}):(\d{1,2})-(\d{1,2}):(\d{1,2})$', 4) || ':' || regexp_extract(h, '^(\S+) (\d{1,2}):(\d{1,2})-(\d{1,2}):(\d{1,2})$', 5) AS ct
  FROM hp
)
SELECT business_id, day, min(o) AS open_minute, max(c) AS close_minute FROM parsed GROUP BY business_id, day
