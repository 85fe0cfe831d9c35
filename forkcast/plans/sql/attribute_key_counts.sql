-- Reference SQL (DuckDB dialect) for attribute_key_counts, over the raw tables as views.
WITH e AS (
  SELECT business_id, unnest(attributes) AS a FROM business
), p AS (
  SELECT business_id,
         trim(CASE WHEN strpos(a, ': ') > 0 THEN substr(a, 1, strpos(a, ': ') - 1) ELSE a END) AS parent,
         CASE WHEN strpos(a, ': ') > 0 THEN trim(substr(a, strpos(a, ': ') + 2)) ELSE '' END AS rest
  FROM e
), d AS (
  SELECT business_id, parent, unnest(string_split(substr(rest, 2, length(rest) - 2), ',')) AS item
  FROM p WHERE parent <> '' AND starts_with(rest, '{') AND ends_with(rest, '}')
), attrs AS (
  SELECT DISTINCT business_id, attribute, value FROM (
    SELECT business_id, parent AS attribute, rest AS value FROM p
    WHERE parent <> '' AND NOT (starts_with(rest, '{') AND ends_with(rest, '}'))
    UNION ALL
    SELECT business_id,
           parent || '.' || trim(regexp_replace(split_part(item, ':', 1), '[''"]', '', 'g')) AS attribute,
           CASE WHEN strpos(item, ':') > 0 THEN trim(substr(item, strpos(item, ':') + 1)) ELSE '' END AS value
    FROM d WHERE trim(item) <> ''
  )
)
SELECT attribute, value, count(DISTINCT business_id) AS businesses FROM attrs GROUP BY attribute, value
