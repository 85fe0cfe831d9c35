-- Reference SQL (DuckDB dialect) for null_profile, over the raw tables as views.
SELECT 'business_id' AS column_name, count(*) FILTER (WHERE business_id IS NULL) AS nulls, CAST(count(*) FILTER (WHERE regexp_matches(business_id, '^\s*$')) AS BIGINT) AS empties, count(*) AS rows FROM business
UNION ALL
SELECT 'name' AS column_name, count(*) FILTER (WHERE name IS NULL) AS nulls, CAST(count(*) FILTER (WHERE regexp_matches(name, '^\s*$')) AS BIGINT) AS empties, count(*) AS rows FROM business
UNION ALL
SELECT 'neighborhood' AS column_name, count(*) FILTER (WHERE neighborhood IS NULL) AS nulls, CAST(count(*) FILTER (WHERE regexp_matches(neighborhood, '^\s*$')) AS BIGINT) AS empties, count(*) AS rows FROM business
UNION ALL
SELECT 'address' AS column_name, count(*) FILTER (WHERE address IS NULL) AS nulls, CAST(count(*) FILTER (WHERE regexp_matches(address, '^\s*$')) AS BIGINT) AS empties, count(*) AS rows FROM business
UNION ALL
SELECT 'city' AS column_name, count(*) FILTER (WHERE city IS NULL) AS nulls, CAST(count(*) FILTER (WHERE regexp_matches(city, '^\s*$')) AS BIGINT) AS empties, count(*) AS rows FROM business
UNION ALL
SELECT 'state' AS column_name, count(*) FILTER (WHERE state IS NULL) AS nulls, CAST(count(*) FILTER (WHERE regexp_matches(state, '^\s*$')) AS BIGINT) AS empties, count(*) AS rows FROM business
UNION ALL
SELECT 'postal_code' AS column_name, count(*) FILTER (WHERE postal_code IS NULL) AS nulls, CAST(count(*) FILTER (WHERE regexp_matches(postal_code, '^\s*$')) AS BIGINT) AS empties, count(*) AS rows FROM business
UNION ALL
SELECT 'latitude' AS column_name, count(*) FILTER (WHERE latitude IS NULL) AS nulls, CAST(0 AS BIGINT) AS empties, count(*) AS rows FROM business
UNION ALL
SELECT 'longitude' AS column_name, count(*) FILTER (WHERE longitude IS NULL) AS nulls, CAST(0 AS BIGINT) AS empties, count(*) AS rows FROM business
UNION ALL
SELECT 'stars' AS column_name, count(*) FILTER (WHERE stars IS NULL) AS nulls, CAST(0 AS BIGINT) AS empties, count(*) AS rows FROM business
UNION ALL
SELECT 'review_count' AS column_name, count(*) FILTER (WHERE review_count IS NULL) AS nulls, CAST(0 AS BIGINT) AS empties, count(*) AS rows FROM business
UNION ALL
SELECT 'is_open' AS column_name, count(*) FILTER (WHERE is_open IS NULL) AS nulls, CAST(0 AS BIGINT) AS empties, count(*) AS rows FROM business
UNION ALL
SELECT 'type' AS column_name, count(*) FILTER (WHERE type IS NULL) AS nulls, CAST(count(*) FILTER (WHERE regexp_matches(type, '^\s*$')) AS BIGINT) AS empties, count(*) AS rows FROM business
UNION ALL
SELECT 'attributes' AS column_name, count(*) FILTER (WHERE attributes IS NULL) AS nulls, CAST(count(*) FILTER (WHERE len(attributes) = 0) AS BIGINT) AS empties, count(*) AS rows FROM business
UNION ALL
SELECT 'categories' AS column_name, count(*) FILTER (WHERE categories IS NULL) AS nulls, CAST(count(*) FILTER (WHERE len(categories) = 0) AS BIGINT) AS empties, count(*) AS rows FROM business
UNION ALL
SELECT 'hours' AS column_name, count(*) FILTER (WHERE hours IS NULL) AS nulls, CAST(count(*) FILTER (WHERE len(hours) = 0) AS BIGINT) AS empties, count(*) AS rows FROM business
