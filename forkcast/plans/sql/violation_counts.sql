-- Reference SQL (DuckDB dialect) for violation_counts, over the raw tables as views.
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
), numbered AS (
  SELECT row_number() OVER () AS rid, violations FROM clean
), ids AS (
  SELECT DISTINCT rid, CAST(trim(v) AS BIGINT) AS violation_id
  FROM (SELECT rid, unnest(string_split(coalesce(violations, ''), ',')) AS v FROM numbered)
  WHERE regexp_matches(trim(v), '^[+-]?[0-9]+$')
), counts AS (
  SELECT violation_id, count(*) AS citations FROM ids GROUP BY violation_id
)
SELECT violation_id, violation_code, violation_demerits, citations,
       CAST(citations * violation_demerits AS BIGINT) AS demerits_total
FROM counts JOIN violation_codes USING (violation_id)
