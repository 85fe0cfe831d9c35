-- Reference SQL (DuckDB dialect) for misspelled_name_link, over the raw tables as views.
WITH typed AS (
  SELECT typed_name, count(*) AS inspections
  FROM (SELECT inspection_id, any_value(trim(regexp_replace(trim(regexp_replace(replace(lower(restaurant_name), '"', ''), '\s+', ' ', 'g')), '#[0-9]+$', ''))) AS typed_name FROM inspection_log WHERE business_id IS NULL GROUP BY inspection_id)
  WHERE typed_name <> '' GROUP BY typed_name
), known AS (
  SELECT known_name, count(*) AS businesses, min(business_id) AS only_id
  FROM (SELECT business_id, trim(regexp_replace(trim(regexp_replace(replace(lower(name), '"', ''), '\s+', ' ', 'g')), '#[0-9]+$', '')) AS known_name FROM business WHERE state = 'NV' AND list_contains(categories, 'Restaurants'))
  WHERE known_name <> '' GROUP BY known_name
)
SELECT typed_name, known_name, CAST(typed_name <> known_name AS INTEGER) AS edits, inspections, businesses,
       CASE WHEN businesses = 1 THEN only_id END AS business_id
FROM typed, known
-- One edit: what stands before some place is equal, and so is what stands after it.
WHERE typed_name = known_name
   OR (abs(length(typed_name) - length(known_name)) <= 1
       AND len(list_filter(range(0, greatest(length(typed_name), length(known_name)) + 1), lambda i:
           left(typed_name, i) = left(known_name, i)
           AND (substr(typed_name, i + 2) = substr(known_name, i + 2)
                OR substr(typed_name, i + 1) = substr(known_name, i + 2)
                OR substr(typed_name, i + 2) = substr(known_name, i + 1)))) > 0)
