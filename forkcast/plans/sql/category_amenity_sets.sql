-- Reference SQL (DuckDB dialect) for category_amenity_sets, over the raw tables as views.
WITH flat AS (
  SELECT * FROM business
  WHERE list_contains(categories, 'Restaurants') AND list_has_any(categories, ['Sandwiches', 'Fast Food', 'Nightlife', 'Pizza', 'Bars', 'Mexican', 'Food', 'American (Traditional)', 'Burgers', 'Chinese', 'Italian', 'American (New)', 'Breakfast & Brunch', 'Thai', 'Indian', 'Sushi Bars', 'Korean', 'Mediterranean', 'Japanese', 'Seafood', 'Middle Eastern', 'Pakistani', 'Barbeque', 'Vietnamese', 'Asian Fusion', 'Diners', 'Greek', 'Vegetarian'])
    AND len(attributes) > 0
    AND len(list_filter(hours, lambda h: regexp_matches(h, '^(\S+) (\d{1,2}):(\d{1,2})-(\d{1,2}):(\d{1,2})$'))) > 0
), e AS (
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
), items AS (
  SELECT DISTINCT business_id, unnest(list_filter(categories, lambda c: c <> 'Restaurants')) AS item FROM flat
  UNION SELECT business_id, attribute || '=True' FROM attrs WHERE value = 'True' AND business_id IN (SELECT business_id FROM flat)
), total AS (
  SELECT count(*) AS n FROM flat
), single AS (
  SELECT item, count(*) / (SELECT n FROM total) AS share FROM items GROUP BY item HAVING count(*) * 20 >= (SELECT n FROM total)
), kept AS (
  SELECT business_id, item, share FROM items JOIN single USING (item)
), sets AS (
  SELECT a.item AS item_1, b.item AS item_2, NULL AS item_3, count(*) AS restaurants, any_value(a.share * b.share) AS chance
  FROM kept a JOIN kept b ON a.business_id = b.business_id AND a.item < b.item GROUP BY ALL
  UNION ALL
  SELECT a.item, b.item, c.item, count(*), any_value(a.share * b.share * c.share)
  FROM kept a JOIN kept b ON a.business_id = b.business_id AND a.item < b.item JOIN kept c ON a.business_id = c.business_id AND b.item < c.item GROUP BY ALL
)
SELECT item_1, item_2, item_3, restaurants, restaurants / n AS support, restaurants / n / chance AS lift
FROM sets, total WHERE restaurants * 20 >= n
