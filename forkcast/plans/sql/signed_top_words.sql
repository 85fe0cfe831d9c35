-- Reference SQL (DuckDB dialect) for signed_top_words, over the raw tables as views.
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
), w AS (
  SELECT CASE WHEN s.sentiment > 0 THEN 'positive' ELSE 'negative' END AS side, t.word
  FROM scored s JOIN tok t USING (tid) WHERE s.sentiment <> 0
), c AS (
  SELECT side, word, count(*) AS n FROM w WHERE word NOT IN (SELECT word FROM stop_words) GROUP BY side, word
), r AS (
  SELECT side, CAST(row_number() OVER (PARTITION BY side ORDER BY n DESC, word) AS INTEGER) AS rank, word, n FROM c
)
SELECT * FROM r WHERE rank <= 100
