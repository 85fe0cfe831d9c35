-- Reference SQL (DuckDB dialect) for consistently_negative_reviewers, over the raw tables as views.
WITH scored AS (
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
)
SELECT business_id, user_id, text, tip_date, year, positive, negative, sentiment FROM scored
), years AS (
  SELECT user_id, year, avg(sentiment) AS m FROM scored WHERE year IS NOT NULL GROUP BY user_id, year
), y AS (
  SELECT user_id, count(*) AS years, count(*) FILTER (WHERE m < 0) AS negative_years FROM years GROUP BY user_id
)
SELECT user_id, count(*) AS tip_count, count(*) FILTER (WHERE sentiment < 0) AS negative_tips, avg(sentiment) AS mean_sentiment,
       any_value(years) AS years, any_value(negative_years) AS negative_years, any_value(years = negative_years) AS consistent
FROM scored JOIN y USING (user_id) WHERE year IS NOT NULL GROUP BY user_id HAVING count(*) > 10
