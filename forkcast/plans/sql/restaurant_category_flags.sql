-- Reference SQL (DuckDB dialect) for restaurant_category_flags, over the raw tables as views.
SELECT business_id,
  CASE WHEN list_contains(categories, 'Sandwiches') THEN true END AS sandwiches,
  CASE WHEN list_contains(categories, 'Fast Food') THEN true END AS fast_food,
  CASE WHEN list_contains(categories, 'Nightlife') THEN true END AS nightlife,
  CASE WHEN list_contains(categories, 'Pizza') THEN true END AS pizza,
  CASE WHEN list_contains(categories, 'Bars') THEN true END AS bars,
  CASE WHEN list_contains(categories, 'Mexican') THEN true END AS mexican,
  CASE WHEN list_contains(categories, 'Food') THEN true END AS food,
  CASE WHEN list_contains(categories, 'American (Traditional)') THEN true END AS american_traditional,
  CASE WHEN list_contains(categories, 'Burgers') THEN true END AS burgers,
  CASE WHEN list_contains(categories, 'Chinese') THEN true END AS chinese,
  CASE WHEN list_contains(categories, 'Italian') THEN true END AS italian,
  CASE WHEN list_contains(categories, 'American (New)') THEN true END AS american_new,
  CASE WHEN list_contains(categories, 'Breakfast & Brunch') THEN true END AS breakfast_brunch,
  CASE WHEN list_contains(categories, 'Thai') THEN true END AS thai,
  CASE WHEN list_contains(categories, 'Indian') THEN true END AS indian,
  CASE WHEN list_contains(categories, 'Sushi Bars') THEN true END AS sushi_bars,
  CASE WHEN list_contains(categories, 'Korean') THEN true END AS korean,
  CASE WHEN list_contains(categories, 'Mediterranean') THEN true END AS mediterranean,
  CASE WHEN list_contains(categories, 'Japanese') THEN true END AS japanese,
  CASE WHEN list_contains(categories, 'Seafood') THEN true END AS seafood,
  CASE WHEN list_contains(categories, 'Middle Eastern') THEN true END AS middle_eastern,
  CASE WHEN list_contains(categories, 'Pakistani') THEN true END AS pakistani,
  CASE WHEN list_contains(categories, 'Barbeque') THEN true END AS barbeque,
  CASE WHEN list_contains(categories, 'Vietnamese') THEN true END AS vietnamese,
  CASE WHEN list_contains(categories, 'Asian Fusion') THEN true END AS asian_fusion,
  CASE WHEN list_contains(categories, 'Diners') THEN true END AS diners,
  CASE WHEN list_contains(categories, 'Greek') THEN true END AS greek,
  CASE WHEN list_contains(categories, 'Vegetarian') THEN true END AS vegetarian
FROM business
WHERE list_contains(categories, 'Restaurants') AND list_has_any(categories, ['Sandwiches', 'Fast Food', 'Nightlife', 'Pizza', 'Bars', 'Mexican', 'Food', 'American (Traditional)', 'Burgers', 'Chinese', 'Italian', 'American (New)', 'Breakfast & Brunch', 'Thai', 'Indian', 'Sushi Bars', 'Korean', 'Mediterranean', 'Japanese', 'Seafood', 'Middle Eastern', 'Pakistani', 'Barbeque', 'Vietnamese', 'Asian Fusion', 'Diners', 'Greek', 'Vegetarian'])
