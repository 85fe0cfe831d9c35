-- Reference SQL (DuckDB dialect) for amenity_flags, over the raw tables as views.
WITH e AS (
  SELECT business_id, unnest(attributes) AS a FROM business
), p AS (
  SELECT business_id,
         trim(CASE WHEN strpos(a, ': ') > 0 THEN substr(a, 1, strpos(a, ': ') - 1) ELSE a END) AS parent,
         CASE WHEN strpos(a, ': ') > 0 THEN trim(substr(a, strpos(a, ': ') + 2)) ELSE '' END AS rest
  FROM e
), d AS (
  SELECT business_id, parent, unnest(string_split(substr(rest, 2, length(rest) - 2), ',')) AS item
  FROM p WHERE parent <> '' AND starts_with(rest, '{') AND ends_with(rest, '}')
), attrs AS (
  SELECT DISTINCT business_id, attribute, value FROM (
    SELECT business_id, parent AS attribute, rest AS value FROM p
    WHERE parent <> '' AND NOT (starts_with(rest, '{') AND ends_with(rest, '}'))
    UNION ALL
    SELECT business_id,
           parent || '.' || trim(regexp_replace(split_part(item, ':', 1), '[''"]', '', 'g')) AS attribute,
           CASE WHEN strpos(item, ':') > 0 THEN trim(substr(item, strpos(item, ':') + 1)) ELSE '' END AS value
    FROM d WHERE trim(item) <> ''
  )
), flat AS (
  SELECT * FROM business
  WHERE list_contains(categories, 'Restaurants') AND list_has_any(categories, ['Sandwiches', 'Fast Food', 'Nightlife', 'Pizza', 'Bars', 'Mexican', 'Food', 'American (Traditional)', 'Burgers', 'Chinese', 'Italian', 'American (New)', 'Breakfast & Brunch', 'Thai', 'Indian', 'Sushi Bars', 'Korean', 'Mediterranean', 'Japanese', 'Seafood', 'Middle Eastern', 'Pakistani', 'Barbeque', 'Vietnamese', 'Asian Fusion', 'Diners', 'Greek', 'Vegetarian'])
    AND len(attributes) > 0
    AND len(list_filter(hours, lambda h: regexp_matches(h, '^(\S+) (\d{1,2}):(\d{1,2})-(\d{1,2}):(\d{1,2})$'))) > 0
), lv AS (SELECT * FROM flat WHERE city = 'Las Vegas')
SELECT lv.business_id,
  CASE WHEN count(*) FILTER (WHERE a.attribute = 'GoodForMeal.dessert' AND a.value IN ('True')) > 0 THEN 1 ELSE 0 END AS dessert,
  CASE WHEN count(*) FILTER (WHERE a.attribute = 'Music.dj' AND a.value IN ('True')) > 0 THEN 1 ELSE 0 END AS dj,
  CASE WHEN count(*) FILTER (WHERE a.attribute = 'BusinessParking.garage' AND a.value IN ('True')) > 0 THEN 1 ELSE 0 END AS garage,
  CASE WHEN count(*) FILTER (WHERE a.attribute = 'Ambience.romantic' AND a.value IN ('True')) > 0 THEN 1 ELSE 0 END AS romantic,
  CASE WHEN count(*) FILTER (WHERE a.attribute = 'BikeParking' AND a.value IN ('True')) > 0 THEN 1 ELSE 0 END AS bike_parking,
  CASE WHEN count(*) FILTER (WHERE a.attribute = 'BusinessAcceptsCreditCards' AND a.value IN ('True')) > 0 THEN 1 ELSE 0 END AS business_accepts_credit_cards,
  CASE WHEN count(*) FILTER (WHERE a.attribute = 'Caters' AND a.value IN ('True')) > 0 THEN 1 ELSE 0 END AS caters,
  CASE WHEN count(*) FILTER (WHERE a.attribute = 'CoatCheck' AND a.value IN ('True')) > 0 THEN 1 ELSE 0 END AS coat_check,
  CASE WHEN count(*) FILTER (WHERE a.attribute = 'DogsAllowed' AND a.value IN ('True')) > 0 THEN 1 ELSE 0 END AS dogs_allowed,
  CASE WHEN count(*) FILTER (WHERE a.attribute = 'DriveThru' AND a.value IN ('True')) > 0 THEN 1 ELSE 0 END AS drive_thru,
  CASE WHEN count(*) FILTER (WHERE a.attribute = 'GoodForDancing' AND a.value IN ('True')) > 0 THEN 1 ELSE 0 END AS good_for_dancing,
  CASE WHEN count(*) FILTER (WHERE a.attribute = 'GoodForKids' AND a.value IN ('True')) > 0 THEN 1 ELSE 0 END AS good_for_kids,
  CASE WHEN count(*) FILTER (WHERE a.attribute = 'HappyHour' AND a.value IN ('True')) > 0 THEN 1 ELSE 0 END AS happy_hour,
  CASE WHEN count(*) FILTER (WHERE a.attribute = 'HasTV' AND a.value IN ('True')) > 0 THEN 1 ELSE 0 END AS has_tv,
  CASE WHEN count(*) FILTER (WHERE a.attribute = 'OutdoorSeating' AND a.value IN ('True')) > 0 THEN 1 ELSE 0 END AS outdoor_seating,
  CASE WHEN count(*) FILTER (WHERE a.attribute = 'RestaurantsDelivery' AND a.value IN ('True')) > 0 THEN 1 ELSE 0 END AS restaurants_delivery,
  CASE WHEN count(*) FILTER (WHERE a.attribute = 'RestaurantsGoodForGroups' AND a.value IN ('True')) > 0 THEN 1 ELSE 0 END AS restaurants_good_for_groups,
  CASE WHEN count(*) FILTER (WHERE a.attribute = 'RestaurantsReservations' AND a.value IN ('True')) > 0 THEN 1 ELSE 0 END AS restaurants_reservations,
  CASE WHEN count(*) FILTER (WHERE a.attribute = 'RestaurantsTableService' AND a.value IN ('True')) > 0 THEN 1 ELSE 0 END AS restaurants_table_service,
  CASE WHEN count(*) FILTER (WHERE a.attribute = 'RestaurantsTakeOut' AND a.value IN ('True')) > 0 THEN 1 ELSE 0 END AS restaurants_take_out,
  CASE WHEN count(*) FILTER (WHERE a.attribute = 'WheelchairAccessible' AND a.value IN ('True')) > 0 THEN 1 ELSE 0 END AS wheelchair_accessible,
  CASE WHEN count(*) FILTER (WHERE a.attribute = 'Alcohol' AND a.value IN ('beer_and_wine')) > 0 THEN 1 ELSE 0 END AS alcohol_beer_wine,
  CASE WHEN count(*) FILTER (WHERE a.attribute = 'Alcohol' AND a.value IN ('full_bar')) > 0 THEN 1 ELSE 0 END AS alcohol_full_bar,
  CASE WHEN count(*) FILTER (WHERE a.attribute = 'NoiseLevel' AND a.value IN ('loud', 'very_loud')) > 0 THEN 1 ELSE 0 END AS noise_loud,
  CASE WHEN count(*) FILTER (WHERE a.attribute = 'NoiseLevel' AND a.value IN ('quiet')) > 0 THEN 1 ELSE 0 END AS noise_quiet,
  CASE WHEN count(*) FILTER (WHERE a.attribute = 'RestaurantsAttire' AND a.value IN ('casual')) > 0 OR count(*) FILTER (WHERE a.attribute = 'RestaurantsAttire') = 0 THEN 1 ELSE 0 END AS attire_casual,
  CAST(coalesce(max(TRY_CAST(a.value AS INTEGER)) FILTER (WHERE a.attribute = 'RestaurantsPriceRange2' AND regexp_matches(a.value, '^\s*[+-]?[0-9]+\s*$')), 0) AS INTEGER) AS price_range,
  CASE WHEN count(*) FILTER (WHERE a.attribute = 'WiFi' AND a.value IN ('free')) > 0 OR count(*) FILTER (WHERE a.attribute = 'RestaurantsAttire' AND a.value IN ('paid')) > 0 THEN 1 ELSE 0 END AS wifi
FROM lv LEFT JOIN attrs a ON a.business_id = lv.business_id
GROUP BY lv.business_id
