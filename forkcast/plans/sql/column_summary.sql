-- Reference SQL (DuckDB dialect) for column_summary, over the raw tables as views.
SELECT 'stars' AS column_name, CAST(min(stars) AS DOUBLE) AS min,
       quantile_cont(CAST(stars AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(stars AS DOUBLE), 0.5) AS median,
       avg(stars) AS mean, quantile_cont(CAST(stars AS DOUBLE), 0.75) AS q3, CAST(max(stars) AS DOUBLE) AS max,
       count(*) FILTER (WHERE stars IS NULL) AS nulls
FROM business
UNION ALL
SELECT 'review_count' AS column_name, CAST(min(review_count) AS DOUBLE) AS min,
       quantile_cont(CAST(review_count AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(review_count AS DOUBLE), 0.5) AS median,
       avg(review_count) AS mean, quantile_cont(CAST(review_count AS DOUBLE), 0.75) AS q3, CAST(max(review_count) AS DOUBLE) AS max,
       count(*) FILTER (WHERE review_count IS NULL) AS nulls
FROM business
UNION ALL
SELECT 'latitude' AS column_name, CAST(min(latitude) AS DOUBLE) AS min,
       quantile_cont(CAST(latitude AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(latitude AS DOUBLE), 0.5) AS median,
       avg(latitude) AS mean, quantile_cont(CAST(latitude AS DOUBLE), 0.75) AS q3, CAST(max(latitude) AS DOUBLE) AS max,
       count(*) FILTER (WHERE latitude IS NULL) AS nulls
FROM business
UNION ALL
SELECT 'longitude' AS column_name, CAST(min(longitude) AS DOUBLE) AS min,
       quantile_cont(CAST(longitude AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(longitude AS DOUBLE), 0.5) AS median,
       avg(longitude) AS mean, quantile_cont(CAST(longitude AS DOUBLE), 0.75) AS q3, CAST(max(longitude) AS DOUBLE) AS max,
       count(*) FILTER (WHERE longitude IS NULL) AS nulls
FROM business
