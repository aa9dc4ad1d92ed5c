-- The friend rule before and after the loads.
WITH merged AS {merge_daily_events},
earlier AS (SELECT user_left, user_right FROM {recommended_pairs}),
later AS (WITH geo_events AS (SELECT * FROM merged) SELECT user_left, user_right FROM {recommended_pairs})
SELECT *, 'added' AS change_type FROM (SELECT * FROM later EXCEPT SELECT * FROM earlier)
UNION ALL
SELECT *, 'removed' FROM (SELECT * FROM earlier EXCEPT SELECT * FROM later)
