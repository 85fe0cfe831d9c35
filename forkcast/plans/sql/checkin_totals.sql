-- Reference SQL (DuckDB dialect) for checkin_totals, over the raw tables as views.
WITH checkin_totals AS (
  SELECT business_id,
         CASE WHEN time IS NULL THEN NULL
              WHEN len(list_filter(time, lambda x: x IS NULL OR strpos(x, ':') = 0
                                   OR NOT regexp_matches(string_split(x, ':')[-1], '^[+-]?[0-9]+$'))) > 0 THEN NULL
              ELSE coalesce(list_sum(list_transform(time, lambda x: CAST(string_split(x, ':')[-1] AS DOUBLE))), 0.0)
         END AS num_checkins,
         type AS type_of_checkins
  FROM checkins
)
SELECT * FROM checkin_totals
