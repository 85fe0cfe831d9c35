-- Reference SQL (DuckDB dialect) for checkins_by_open_hour, over the raw tables as views.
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
), resolved AS (
  SELECT business_id, day, min(o) AS open_minute, max(c) AS close_minute FROM parsed GROUP BY business_id, day
), days AS (
  SELECT unnest(['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday']) AS day, unnest(range(0, 7)) AS i
), opened AS (
  SELECT DISTINCT business_id, (i * 24 + unnest(range(open_minute // 60, (close_minute - 1 + CASE WHEN close_minute < open_minute THEN 1440 ELSE 0 END) // 60 + 1))) % 168 AS slot
  FROM resolved JOIN days USING (day) WHERE open_minute <> close_minute
), slots AS (
  SELECT business_id, unnest(time) AS t FROM (SELECT DISTINCT * FROM checkins) WHERE business_id IN (SELECT business_id FROM resolved)
), visits AS (
  SELECT business_id, i * 24 + CAST(regexp_extract(t, '-(\d+):', 1) AS INTEGER) AS slot, CAST(split_part(t, ':', 2) AS BIGINT) AS n
  FROM slots JOIN days ON left(t, 3) = left(day, 3)
  WHERE regexp_matches(t, '^(Mon|Tue|Wed|Thu|Fri|Sat|Sun)-([01]?[0-9]|2[0-3]):[0-9]+$')
), both_sides AS (
  SELECT business_id, slot, 1 AS o, 0 AS n, 0 AS closed FROM opened
  UNION ALL
  SELECT v.business_id, v.slot, 0, n, CASE WHEN o.slot IS NULL THEN n ELSE 0 END FROM visits v LEFT JOIN opened o ON v.business_id = o.business_id AND v.slot = o.slot
)
SELECT state, day, CAST(slot % 24 AS INTEGER) AS hour, CAST(sum(o) AS BIGINT) AS open_restaurants, CAST(sum(n) AS BIGINT) AS checkins, CAST(sum(closed) AS BIGINT) AS checkins_closed
FROM both_sides JOIN business USING (business_id) JOIN days ON slot // 24 = i GROUP BY state, day, slot
