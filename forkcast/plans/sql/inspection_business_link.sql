WITH visits AS (
    SELECT serial_number,
           any_value(trim(regexp_replace(trim(regexp_replace(replace(lower(restaurant_name), '"', ''), '\s+', ' ', 'g')), '#[0-9]+$', ''))) AS name,
           any_value(regexp_extract(location_1, '^\([ \t]*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+))[ \t]*,[ \t]*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+))[ \t]*\)$', ['lat', 'lon'])) AS point
    FROM inspections GROUP BY serial_number
), located AS (
    SELECT serial_number, name, TRY_CAST(point.lat AS DOUBLE) AS lat, -abs(TRY_CAST(point.lon AS DOUBLE)) AS lon FROM visits
), named AS (
    SELECT business_id, latitude, longitude,
           trim(regexp_replace(trim(regexp_replace(replace(lower(name), '"', ''), '\s+', ' ', 'g')), '#[0-9]+$', '')) AS name
    FROM business WHERE state = 'NV' AND list_contains(categories, 'Restaurants')
), pairs AS (
    SELECT v.serial_number, b.business_id, count(b.business_id) OVER (PARTITION BY v.serial_number) AS candidates,
           pow(sin(radians(v.lat - b.latitude) / 2), 2)
           + cos(radians(v.lat)) * cos(radians(b.latitude)) * pow(sin(radians(v.lon - b.longitude) / 2), 2) AS distance
    FROM located v LEFT JOIN named b ON b.name = v.name AND b.name <> ''
)
SELECT serial_number,
       CASE WHEN max(candidates) = 1 THEN min(business_id)
            ELSE first(business_id ORDER BY round(distance, 18), business_id) FILTER (WHERE distance IS NOT NULL) END AS business_id,
       max(candidates) AS candidates
FROM pairs GROUP BY serial_number
