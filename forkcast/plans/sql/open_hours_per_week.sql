-- Reference SQL (DuckDB dialect) for open_hours_per_week, over the raw tables as views.
WITH flat AS (
  SELECT * FROM business
  WHERE list_contains(categories, 'Restaurants') AND list_has_any(categories, ['Sandwiches', 'Fast Food', 'Nightlife', 'Pizza', 'Bars', 'Mexican', 'Food', 'American (Traditional)', 'Burgers', 'Chinese', 'Italian', 'American (New)', 'Breakfast & Brunch', 'Thai', 'Indian', 'Sushi Bars', 'Korean', 'Mediterranean', 'Japanese', 'Seafood', 'Middle Eastern', 'Pakistani', 'Barbeque', 'Vietnamese', 'Asian Fusion', 'Diners', 'Greek', 'Vegetarian'])
    AND len(attributes) > 0
    AND len(list_filter(hours, lambda h: regexp_matches(h, '^(\S+) (\d{1,2}):(\d{1,2})-(\d{1,2}):(\d{1,2})$'))) > 0
), lv AS (SELECT * FROM flat WHERE city = 'Las Vegas'), hp AS (
  SELECT business_id, h FROM (SELECT business_id, unnest(hours) AS h FROM lv)
  WHERE regexp_matches(h, '^(\S+) (\d{1,2}):(\d{1,2})-(\d{1,2}):(\d{1,2})$')
), parsed AS (
  SELECT business_id, regexp_extract(h, '^(\S+) (\d{1,2}):(\d{1,2})-(\d{1,2}):(\d{1,2})$', 1) AS day,
         CAST(regexp_extract(h, '^(\S+) (\d{1,2}):(\d{1,2})-(\d{1,2}):(\d{1,2})$', 2) AS INTEGER) * 60 + CAST(regexp_extract(h, '^(\S+) (\d{1,2}):(\d{1,2})-(\d{1,2}):(\d{1,2})$', 3) AS INTEGER) AS o,
         CAST(regexp_extract(h, '^(\S+) (\d{1,2}):(\d{1,2})-(\d{1,2}):(\d{1,2})$', 4) AS INTEGER) * 60 + CAST(regexp_extract(h, '^(\S+) (\d{1,2}):(\d{1,2})-(\d{1,2}):(\d{1,2})$', 5) AS INTEGER) AS c,
         regexp_extract(h, '^(\S+) (\d{1,2}):(\d{1,2})-(\d{1,2}):(\d{1,2})$', 2) || ':' || regexp_extract(h, '^(\S+) (\d{1,2}):(\d{1,2})-(\d{1,2}):(\d{1,2})$', 3) AS ot,
         regexp_extract(h, '^(\S+) (\d{1,2}):(\d{1,2})-(\d{1,2}):(\d{1,2})$', 4) || ':' || regexp_extract(h, '^(\S+) (\d{1,2}):(\d{1,2})-(\d{1,2}):(\d{1,2})$', 5) AS ct
  FROM hp
), wide AS (
  SELECT business_id,
  (min({'m': o, 't': ot}) FILTER (WHERE day = 'Monday')).t AS monday_open,
  (min({'m': -c, 't': ct}) FILTER (WHERE day = 'Monday')).t AS monday_close,
  (min({'m': o, 't': ot}) FILTER (WHERE day = 'Tuesday')).t AS tuesday_open,
  (min({'m': -c, 't': ct}) FILTER (WHERE day = 'Tuesday')).t AS tuesday_close,
  (min({'m': o, 't': ot}) FILTER (WHERE day = 'Wednesday')).t AS wednesday_open,
  (min({'m': -c, 't': ct}) FILTER (WHERE day = 'Wednesday')).t AS wednesday_close,
  (min({'m': o, 't': ot}) FILTER (WHERE day = 'Thursday')).t AS thursday_open,
  (min({'m': -c, 't': ct}) FILTER (WHERE day = 'Thursday')).t AS thursday_close,
  (min({'m': o, 't': ot}) FILTER (WHERE day = 'Friday')).t AS friday_open,
  (min({'m': -c, 't': ct}) FILTER (WHERE day = 'Friday')).t AS friday_close,
  (min({'m': o, 't': ot}) FILTER (WHERE day = 'Saturday')).t AS saturday_open,
  (min({'m': -c, 't': ct}) FILTER (WHERE day = 'Saturday')).t AS saturday_close,
  (min({'m': o, 't': ot}) FILTER (WHERE day = 'Sunday')).t AS sunday_open,
  (min({'m': -c, 't': ct}) FILTER (WHERE day = 'Sunday')).t AS sunday_close
  FROM parsed GROUP BY business_id
)
SELECT lv.business_id, CAST(abs(coalesce(TRY_CAST(split_part(w.monday_close, ':', 1) AS INTEGER), 99) - coalesce(TRY_CAST(split_part(w.monday_open, ':', 1) AS INTEGER), 99)) + abs(coalesce(TRY_CAST(split_part(w.tuesday_close, ':', 1) AS INTEGER), 99) - coalesce(TRY_CAST(split_part(w.tuesday_open, ':', 1) AS INTEGER), 99)) + abs(coalesce(TRY_CAST(split_part(w.wednesday_close, ':', 1) AS INTEGER), 99) - coalesce(TRY_CAST(split_part(w.wednesday_open, ':', 1) AS INTEGER), 99)) + abs(coalesce(TRY_CAST(split_part(w.thursday_close, ':', 1) AS INTEGER), 99) - coalesce(TRY_CAST(split_part(w.thursday_open, ':', 1) AS INTEGER), 99)) + abs(coalesce(TRY_CAST(split_part(w.friday_close, ':', 1) AS INTEGER), 99) - coalesce(TRY_CAST(split_part(w.friday_open, ':', 1) AS INTEGER), 99)) + abs(coalesce(TRY_CAST(split_part(w.saturday_close, ':', 1) AS INTEGER), 99) - coalesce(TRY_CAST(split_part(w.saturday_open, ':', 1) AS INTEGER), 99)) + abs(coalesce(TRY_CAST(split_part(w.sunday_close, ':', 1) AS INTEGER), 99) - coalesce(TRY_CAST(split_part(w.sunday_open, ':', 1) AS INTEGER), 99)) AS DOUBLE) AS openhours_per_week,
       CASE WHEN coalesce(TRY_CAST(split_part(w.friday_open, ':', 1) AS INTEGER), 99) <> 99 THEN 1 ELSE 0 END AS friday_open,
       CASE WHEN coalesce(TRY_CAST(split_part(w.saturday_open, ':', 1) AS INTEGER), 99) <> 99 THEN 1 ELSE 0 END AS saturday_open,
       CASE WHEN coalesce(TRY_CAST(split_part(w.sunday_open, ':', 1) AS INTEGER), 99) <> 99 THEN 1 ELSE 0 END AS sunday_open
FROM lv LEFT JOIN wide w USING (business_id)
