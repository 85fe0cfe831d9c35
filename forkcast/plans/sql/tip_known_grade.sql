-- Reference SQL (DuckDB dialect) for tip_known_grade, over the raw tables as views.
WITH graded AS (
  SELECT DISTINCT inspection_id, business_id, inspection_date, grade FROM inspection_log
  WHERE business_id IS NOT NULL AND inspection_date IS NOT NULL AND grade <> ''
), tip AS (
  SELECT DISTINCT ON (tip_id) tip_id, business_id, tip_date, text FROM tip_log
  WHERE tip_date IS NOT NULL AND business_id IN (SELECT business_id FROM graded)
    AND business_id IN (SELECT business_id FROM business WHERE list_contains(categories, 'Restaurants'))
), lex AS (
  SELECT word, count(*) FILTER (WHERE sentiment = 'positive') AS pos, count(*) FILTER (WHERE sentiment = 'negative') AS neg
  FROM sentiment_words WHERE lexicon = 'polar' GROUP BY word
), scores AS (
  SELECT tip_id, CAST(sum(pos) - sum(neg) AS BIGINT) AS sentiment
  FROM (SELECT tip_id, unnest(regexp_split_to_array(lower(regexp_replace(text, '[[:punct:]0-9]', '', 'g')), '\s+')) AS word FROM tip)
  JOIN lex USING (word) GROUP BY tip_id HAVING sum(pos + neg) > 0
), known AS (
  SELECT tip_id, max({'d': inspection_date, 'i': inspection_id, 'g': grade}) AS k
  FROM tip JOIN graded USING (business_id) WHERE inspection_date < tip_date GROUP BY tip_id
)
SELECT tip_id, business_id, tip_date, k.g AS grade, k.d AS grade_date, sentiment
FROM tip LEFT JOIN known USING (tip_id) LEFT JOIN scores USING (tip_id)
