-- Reference SQL (DuckDB dialect) for grade_trend_per_restaurant, over the raw tables as views.
WITH rtips AS (
  SELECT business_id, user_id, text, likes,
         CASE WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
              THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS tip_date
  FROM tips
  WHERE business_id IN (SELECT business_id FROM business WHERE list_contains(categories, 'Restaurants'))
), rt AS (
  SELECT *, CAST(year(tip_date) AS INTEGER) AS year FROM rtips
), numbered AS (
  SELECT row_number() OVER () AS tid, * FROM rt
), tok AS (
  SELECT tid, unnest(list_filter(regexp_split_to_array(lower(regexp_replace(text, '[[:punct:]0-9]', '', 'g')), '\s+'), lambda t: t <> '')) AS word FROM numbered
), lex AS (
  SELECT word,
         count(*) FILTER (WHERE sentiment = 'positive') AS pos,
         count(*) FILTER (WHERE sentiment = 'negative') AS neg
  FROM sentiment_words WHERE lexicon = 'polar' GROUP BY word
), hits AS (
  SELECT tid, CAST(sum(pos) AS BIGINT) AS positive, CAST(sum(neg) AS BIGINT) AS negative
  FROM tok JOIN lex USING (word) GROUP BY tid
), scored AS (
  SELECT business_id, user_id, text, tip_date, year, positive, negative,
         positive - negative AS sentiment, tid
  FROM numbered JOIN hits USING (tid)
  WHERE positive + negative > 0
), clean0 AS (
  SELECT DISTINCT restaurant_name, location_name, category_name, address, city, zip, zip_codes,
         location_1, current_demerits, current_grade, employee_id, inspection_type,
         inspection_demerits, inspection_grade, inspection_result, permit_status, violations,
         inspection_date
  FROM inspections
  WHERE city = 'Las Vegas' AND inspection_type = 'Routine Inspection' AND length(location_1) = 25
), dated AS (
  SELECT restaurant_name, inspection_grade, CAST(year(try_strptime(left(inspection_date, 10), '%m/%d/%Y')) AS INTEGER) AS year
  FROM clean0 WHERE regexp_matches(inspection_date, '^[0-9]{2}/[0-9]{2}/[0-9]{4}')
), years AS (
  SELECT restaurant_name, year, count(*) AS nr_inspection, count(*) FILTER (WHERE inspection_grade IN ('A', 'a')) AS nr_a
  FROM dated WHERE year IS NOT NULL GROUP BY restaurant_name, year
), rated AS (
  SELECT *, CAST(round_even(nr_a / nr_inspection, 2) AS DOUBLE) AS a_rate FROM years
), said AS (
  SELECT name AS restaurant_name, scored.year, count(*) AS n, avg(sentiment) AS mean_sentiment
  FROM scored JOIN business USING (business_id)
  WHERE business.city = 'Las Vegas' AND list_contains(categories, 'Restaurants') GROUP BY name, scored.year
)
SELECT restaurant_name, year, nr_inspection, nr_a, a_rate, a_rate - lag(a_rate) OVER (PARTITION BY restaurant_name ORDER BY year) AS a_rate_change,
       coalesce(n, 0) AS tip_count, mean_sentiment
FROM rated LEFT JOIN said USING (restaurant_name, year)
