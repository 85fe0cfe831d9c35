-- Reference SQL (DuckDB dialect) for bottom_sentiment_businesses_2016, over the raw tables as views.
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
), flat AS (
  SELECT * FROM business
  WHERE list_contains(categories, 'Restaurants') AND list_has_any(categories, ['Sandwiches', 'Fast Food', 'Nightlife', 'Pizza', 'Bars', 'Mexican', 'Food', 'American (Traditional)', 'Burgers', 'Chinese', 'Italian', 'American (New)', 'Breakfast & Brunch', 'Thai', 'Indian', 'Sushi Bars', 'Korean', 'Mediterranean', 'Japanese', 'Seafood', 'Middle Eastern', 'Pakistani', 'Barbeque', 'Vietnamese', 'Asian Fusion', 'Diners', 'Greek', 'Vegetarian'])
    AND len(attributes) > 0
    AND len(list_filter(hours, lambda h: regexp_matches(h, '^(\S+) (\d{1,2}):(\d{1,2})-(\d{1,2}):(\d{1,2})$'))) > 0
), yearly AS (
  SELECT s.business_id, s.year, avg(s.sentiment) AS mean_sentiment, count(*) AS tip_count, f.name, f.stars, f.city
  FROM scored s JOIN flat f USING (business_id)
  WHERE s.year IS NOT NULL AND s.year <= 2016
  GROUP BY s.business_id, s.year, f.name, f.stars, f.city
), cand AS (
  SELECT * FROM yearly
  WHERE year = 2016 AND tip_count > 10 AND business_id IN (SELECT business_id FROM yearly WHERE year = 2010)
), top5 AS (
  SELECT CAST(row_number() OVER (ORDER BY mean_sentiment DESC, business_id) AS INTEGER) AS rank, business_id, name, city, mean_sentiment, tip_count
  FROM cand ORDER BY mean_sentiment DESC, business_id LIMIT 5
), bottom5 AS (
  SELECT CAST(row_number() OVER (ORDER BY mean_sentiment ASC, business_id) AS INTEGER) AS rank, business_id, name, city, mean_sentiment, tip_count
  FROM cand ORDER BY mean_sentiment ASC, business_id LIMIT 5
)
SELECT * FROM bottom5
