-- Reference SQL (DuckDB dialect) for restaurant_turning_points, over the raw tables as views.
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
), dated AS (
  SELECT business_id, CAST(date_trunc('month', tip_date) AS DATE) AS month, sentiment FROM scored WHERE tip_date IS NOT NULL
), cuts AS (
  SELECT m.business_id, m.month AS turn_month, count(*) AS n, count(*) FILTER (WHERE d.month < m.month) AS n1,
         avg(sentiment) FILTER (WHERE d.month < m.month) AS mean_before, avg(sentiment) FILTER (WHERE d.month >= m.month) AS mean_after,
         var_pop(sentiment) * count(*) AS t,
         var_pop(sentiment) FILTER (WHERE d.month < m.month) * count(*) FILTER (WHERE d.month < m.month)
         + var_pop(sentiment) FILTER (WHERE d.month >= m.month) * count(*) FILTER (WHERE d.month >= m.month) AS s
  FROM (SELECT DISTINCT business_id, month FROM dated) m JOIN dated d ON m.business_id = d.business_id GROUP BY m.business_id, m.month
), best AS (
  SELECT * FROM (SELECT *, min(s) OVER (PARTITION BY business_id) AS least FROM cuts WHERE n1 > 10 AND n - n1 > 10)
  WHERE s <= least + 1e-9 QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY turn_month) = 1
)
SELECT business_id, n AS tip_count, turn_month, mean_before, mean_after, CASE WHEN s > 1e-9 THEN (n - 2) * (t - s) / s END AS strength,
       CASE WHEN t - s <= 16 * s / (n - 2) + 1e-9 THEN 'none' WHEN mean_after > mean_before THEN 'better' ELSE 'worse' END AS turn
FROM best
