-- Reference SQL (DuckDB dialect) for activity_rollup, over the raw tables as views.
WITH tip_totals AS (
  SELECT business_id,
         CASE WHEN count(*) FILTER (WHERE likes IS NULL) > 0 THEN NULL ELSE CAST(sum(likes) AS DOUBLE) END AS total_num_tip_likes,
         count(*) AS total_num_tips
  FROM tips GROUP BY business_id
), checkin_totals AS (
  SELECT business_id,
         CASE WHEN time IS NULL THEN NULL
              WHEN len(list_filter(time, lambda x: x IS NULL OR strpos(x, ':') = 0
                                   OR NOT regexp_matches(string_split(x, ':')[-1], '^[+-]?[0-9]+$'))) > 0 THEN NULL
              ELSE coalesce(list_sum(list_transform(time, lambda x: CAST(string_split(x, ':')[-1] AS DOUBLE))), 0.0)
         END AS num_checkins,
         type AS type_of_checkins
  FROM checkins
)
SELECT business_id, total_num_tip_likes, total_num_tips, num_checkins, type_of_checkins
FROM tip_totals FULL OUTER JOIN checkin_totals USING (business_id)
