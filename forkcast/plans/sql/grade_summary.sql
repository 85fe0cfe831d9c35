-- Reference SQL (DuckDB dialect) for grade_summary, over the raw tables as views.
WITH clean0 AS (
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
)
SELECT * FROM grade_summary
