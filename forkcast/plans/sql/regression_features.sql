-- Reference SQL (DuckDB dialect) for regression_features, over the raw tables as views.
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
)
SELECT e.business_id, e.state, e.stars,
       CASE WHEN list_contains(b.categories, 'Sandwiches') THEN 1 ELSE 0 END AS sandwiches,
       CASE WHEN list_contains(b.categories, 'Fast Food') THEN 1 ELSE 0 END AS fast_food,
       CASE WHEN list_contains(b.categories, 'Pizza') THEN 1 ELSE 0 END AS pizza,
       CASE WHEN list_contains(b.categories, 'Mexican') THEN 1 ELSE 0 END AS mexican,
       CASE WHEN list_contains(b.categories, 'American (Traditional)') THEN 1 ELSE 0 END AS american_traditional,
       CASE WHEN list_contains(b.categories, 'Burgers') THEN 1 ELSE 0 END AS burgers,
       CASE WHEN list_contains(b.categories, 'Chinese') THEN 1 ELSE 0 END AS chinese,
       CASE WHEN list_contains(b.categories, 'Italian') THEN 1 ELSE 0 END AS italian,
       CASE WHEN list_contains(b.categories, 'American (New)') THEN 1 ELSE 0 END AS american_new,
       CASE WHEN list_contains(b.categories, 'Breakfast & Brunch') THEN 1 ELSE 0 END AS breakfast_brunch,
       CASE WHEN list_contains(b.categories, 'Thai') THEN 1 ELSE 0 END AS thai,
       CASE WHEN list_contains(b.categories, 'Indian') THEN 1 ELSE 0 END AS indian,
       CASE WHEN list_contains(b.categories, 'Sushi Bars') THEN 1 ELSE 0 END AS sushi_bars,
       CASE WHEN list_contains(b.categories, 'Korean') THEN 1 ELSE 0 END AS korean,
       CASE WHEN list_contains(b.categories, 'Mediterranean') THEN 1 ELSE 0 END AS mediterranean,
       CASE WHEN list_contains(b.categories, 'Japanese') THEN 1 ELSE 0 END AS japanese,
       CASE WHEN list_contains(b.categories, 'Seafood') THEN 1 ELSE 0 END AS seafood,
       CASE WHEN list_contains(b.categories, 'Middle Eastern') THEN 1 ELSE 0 END AS middle_eastern,
       CASE WHEN list_contains(b.categories, 'Pakistani') THEN 1 ELSE 0 END AS pakistani,
       CASE WHEN list_contains(b.categories, 'Barbeque') THEN 1 ELSE 0 END AS barbeque,
       CASE WHEN list_contains(b.categories, 'Vietnamese') THEN 1 ELSE 0 END AS vietnamese,
       CASE WHEN list_contains(b.categories, 'Asian Fusion') THEN 1 ELSE 0 END AS asian_fusion,
       CASE WHEN list_contains(b.categories, 'Greek') THEN 1 ELSE 0 END AS greek,
       CASE WHEN list_contains(b.categories, 'Vegetarian') THEN 1 ELSE 0 END AS vegetarian,
       e.price_range, e.gdp_quintile, e.census_quintile
FROM econ e JOIN business b USING (business_id)
