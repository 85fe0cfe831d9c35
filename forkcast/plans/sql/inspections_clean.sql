-- Reference SQL (DuckDB dialect) for inspections_clean, over the raw tables as views.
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
)
SELECT * FROM clean
