-- Reference SQL (DuckDB dialect) for cuisine_rating_by_state, over the raw tables as views.
WITH flat AS (
  SELECT * FROM business
  WHERE list_contains(categories, 'Restaurants') AND list_has_any(categories, ['Sandwiches', 'Fast Food', 'Nightlife', 'Pizza', 'Bars', 'Mexican', 'Food', 'American (Traditional)', 'Burgers', 'Chinese', 'Italian', 'American (New)', 'Breakfast & Brunch', 'Thai', 'Indian', 'Sushi Bars', 'Korean', 'Mediterranean', 'Japanese', 'Seafood', 'Middle Eastern', 'Pakistani', 'Barbeque', 'Vietnamese', 'Asian Fusion', 'Diners', 'Greek', 'Vegetarian'])
    AND len(attributes) > 0
    AND len(list_filter(hours, lambda h: regexp_matches(h, '^(\S+) (\d{1,2}):(\d{1,2})-(\d{1,2}):(\d{1,2})$'))) > 0
), st AS (
  SELECT replace(c.state, '.', '') AS state, c.census, g.gdp, g.state_abbr
  FROM state_census c JOIN state_gdp g ON replace(c.state, '.', '') = g.state
), j AS (
  SELECT f.business_id, st.state_abbr AS state, f.stars, list_max(list_transform(
           list_filter(attributes, lambda a: strpos(a, ': ') > 0
                       AND trim(substr(a, 1, strpos(a, ': ') - 1)) = 'RestaurantsPriceRange2'
                       AND NOT (starts_with(trim(substr(a, strpos(a, ': ') + 2)), '{')
                                AND ends_with(trim(substr(a, strpos(a, ': ') + 2)), '}'))),
           lambda a: trim(substr(a, strpos(a, ': ') + 2)))) AS price_range, st.gdp, st.census
  FROM flat f JOIN st ON f.state = st.state_abbr
), q AS (
  SELECT quantile_cont(gdp, [0.2, 0.4, 0.6, 0.8]) AS qg,
         quantile_cont(CAST(census AS DOUBLE), [0.2, 0.4, 0.6, 0.8]) AS qc FROM j
), econ AS (
  SELECT business_id, state, stars, price_range, gdp, census,
         CAST(1 + list_sum(list_transform(qg, lambda x: (x < gdp)::INT)) AS INTEGER) AS gdp_quintile,
         CAST(1 + list_sum(list_transform(qc, lambda x: (x < census)::INT)) AS INTEGER) AS census_quintile
  FROM j, q
), listed AS (
  SELECT business_id, review_count, unnest(list_distinct(list_filter(categories, lambda c: list_contains(['American (New)', 'American (Traditional)', 'Asian Fusion', 'Burgers', 'Chinese', 'Greek', 'Indian', 'Italian', 'Japanese', 'Korean', 'Mediterranean', 'Mexican', 'Middle Eastern', 'Pakistani', 'Pizza', 'Sandwiches', 'Seafood', 'Sushi Bars', 'Thai', 'Vegetarian', 'Vietnamese'], c)))) AS cuisine FROM business
)
SELECT cuisine, state, count(*) AS restaurants, avg(stars) AS mean_stars, CAST(sum(review_count) AS BIGINT) AS total_reviews,
       any_value(gdp_quintile) AS gdp_quintile, any_value(census_quintile) AS census_quintile
FROM econ JOIN listed USING (business_id) GROUP BY cuisine, state
