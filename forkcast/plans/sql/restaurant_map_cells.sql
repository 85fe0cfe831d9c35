-- Reference SQL (DuckDB dialect) for restaurant_map_cells, over the raw tables as views.
-- Cells are cut level by level, from the whole globe down.
WITH RECURSIVE flat AS (
  SELECT * FROM business
  WHERE list_contains(categories, 'Restaurants') AND list_has_any(categories, ['Sandwiches', 'Fast Food', 'Nightlife', 'Pizza', 'Bars', 'Mexican', 'Food', 'American (Traditional)', 'Burgers', 'Chinese', 'Italian', 'American (New)', 'Breakfast & Brunch', 'Thai', 'Indian', 'Sushi Bars', 'Korean', 'Mediterranean', 'Japanese', 'Seafood', 'Middle Eastern', 'Pakistani', 'Barbeque', 'Vietnamese', 'Asian Fusion', 'Diners', 'Greek', 'Vegetarian'])
    AND len(attributes) > 0
    AND len(list_filter(hours, lambda h: regexp_matches(h, '^(\S+) (\d{1,2}):(\d{1,2})-(\d{1,2}):(\d{1,2})$'))) > 0
), clean0 AS (
  SELECT DISTINCT restaurant_name, location_name, category_name, address, city, zip, zip_codes,
         location_1, current_demerits, current_grade, employee_id, inspection_type,
         inspection_demerits, inspection_grade, inspection_result, permit_status, violations,
         inspection_date
  FROM inspections
  WHERE city = 'Las Vegas' AND inspection_type = 'Routine Inspection' AND length(location_1) = 25
), clean AS (
  SELECT *, substr(location_1, 2, 9) AS latitude_text,
         CASE WHEN substr(trim(substr(location_1, 13, 10)), 1, 1) <> '-'
              THEN '-' || trim(substr(location_1, 13, 10))
              ELSE trim(substr(location_1, 13, 10)) END AS longitude_text
  FROM clean0
), s AS (
  SELECT restaurant_name,
         count(*) FILTER (WHERE inspection_grade IN ('A', 'a')) AS nr_a,
         count(*) FILTER (WHERE inspection_grade IN ('B', 'b')) AS nr_b,
         count(*) FILTER (WHERE inspection_grade = 'C') AS nr_c,
         count(*) FILTER (WHERE inspection_grade = 'O') AS nr_o,
         count(*) FILTER (WHERE inspection_grade = 'P') AS nr_p,
         count(*) FILTER (WHERE inspection_grade = 'S') AS nr_s,
         count(*) FILTER (WHERE inspection_grade = 'X') AS nr_x,
         count(*) AS nr_inspection,
         min({'la': latitude_text, 'lo': longitude_text}) AS pt
  FROM clean GROUP BY restaurant_name
), r AS (
  SELECT *, CAST(round_even(nr_a / nr_inspection, 2) AS DOUBLE) AS a_rate FROM s
), cuts AS (
  SELECT quantile_cont(a_rate, [0.2, 0.4, 0.6, 0.8]) AS c FROM r
), grade_summary AS (
  SELECT restaurant_name, nr_a, nr_b, nr_c, nr_o, nr_p, nr_s, nr_x, nr_inspection, a_rate,
         TRY_CAST(pt.la AS DOUBLE) AS lat, TRY_CAST(pt.lo AS DOUBLE) AS lon,
         CAST(1 + (c[1] < a_rate)::INT + (c[2] < a_rate)::INT + (c[3] < a_rate)::INT
              + (c[4] < a_rate)::INT AS INTEGER) AS a_quintile
  FROM r, cuts
  WHERE TRY_CAST(pt.la AS DOUBLE) IS NOT NULL AND TRY_CAST(pt.lo AS DOUBLE) IS NOT NULL
), points AS (
  SELECT 'stars' AS layer, latitude AS lat, longitude AS lon, stars AS facet FROM flat
  UNION ALL SELECT 'grade', lat, lon, CAST(a_quintile AS DOUBLE) FROM grade_summary
), placed AS (
  SELECT * FROM points WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
), cut AS (
  SELECT layer, lat, lon, facet, 0 AS depth, CAST(0 AS BIGINT) AS lat_cell, CAST(0 AS BIGINT) AS lon_cell,
         count(*) OVER (PARTITION BY layer) AS n FROM placed
  UNION ALL
  SELECT *, count(*) OVER (PARTITION BY layer, lat_cell, lon_cell) AS n FROM (
    SELECT layer, lat, lon, facet, depth + 1 AS depth,
           2 * lat_cell + (lat >= -90 + (2 * lat_cell + 1) * 180 / pow(2, depth + 1))::INT AS lat_cell,
           2 * lon_cell + (lon >= -180 + (2 * lon_cell + 1) * 360 / pow(2, depth + 1))::INT AS lon_cell
    FROM cut WHERE n > 50 AND depth < 20)
)
SELECT layer, depth, lat_cell, lon_cell, facet, count(*) AS restaurants
FROM cut WHERE n <= 50 OR depth = 20 GROUP BY ALL
