-- Reference SQL (DuckDB dialect) for flagged_reviewer_tips, over the raw tables as views.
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
), m AS (
  SELECT business_id, year, avg(sentiment) AS m FROM scored WHERE year IS NOT NULL GROUP BY business_id, year
), deviation AS (
  SELECT user_id, business_id, year, sqrt(avg((sentiment - m) * (sentiment - m))) AS rms_deviation,
         count(*) AS n, avg(sentiment) AS mean_sentiment
  FROM scored JOIN m USING (business_id, year)
  GROUP BY user_id, business_id, year HAVING count(*) > 10
)
SELECT s.user_id, s.business_id, s.year, regexp_replace(s.text, '[[:punct:]0-9]', '', 'g') AS text, s.sentiment
FROM scored s JOIN deviation d ON s.user_id = d.user_id AND s.business_id = d.business_id AND s.year = d.year
