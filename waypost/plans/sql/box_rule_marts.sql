-- Events, users and residents per city under the box rule and under the nearest-city rule.
WITH boxed AS (
    SELECT user_id, event_id, time_utc, act_city, lag(act_city) OVER history AS previous_city,
           max(time_utc) OVER (PARTITION BY user_id) AS last_seen_at
    FROM (SELECT DISTINCT event_id, act_city FROM {closest_box_city} WHERE act_city IS NOT NULL)
    JOIN {distinct_events} USING (event_id)
    WINDOW history AS (PARTITION BY user_id ORDER BY time_utc, event_id)
), stays AS (
    SELECT user_id, act_city, row_number() OVER history AS stay_no,
           coalesce(lead(time_utc) OVER history, last_seen_at) >= time_utc + INTERVAL 27 DAY AS is_long
    FROM boxed
    WHERE act_city IS DISTINCT FROM previous_city
    WINDOW history AS (PARTITION BY user_id ORDER BY time_utc, event_id)
), box_profiles AS MATERIALIZED (
    SELECT user_id, arg_max(act_city, stay_no) AS act_city, arg_max(act_city, stay_no) FILTER (is_long) AS home_city
    FROM stays
    GROUP BY user_id
), profiles AS MATERIALIZED {user_profile}
SELECT city,
       (SELECT count(*) FROM {box_join} e WHERE e.city IS NOT DISTINCT FROM c.city) AS box_events,
       (SELECT count(*) FROM box_profiles WHERE act_city IS NOT DISTINCT FROM c.city) AS box_users,
       (SELECT count(*) FROM box_profiles WHERE home_city IS NOT DISTINCT FROM c.city) AS box_residents,
       (SELECT count(*) FROM {zoned_events} e WHERE e.city IS NOT DISTINCT FROM c.city) AS standard_events,
       (SELECT count(*) FROM profiles WHERE act_city IS NOT DISTINCT FROM c.city) AS standard_users,
       (SELECT count(*) FROM profiles WHERE home_city IS NOT DISTINCT FROM c.city) AS standard_residents,
       (SELECT count(*) FROM profiles p JOIN box_profiles b USING (user_id)
        WHERE p.home_city IS NOT DISTINCT FROM c.city AND b.home_city IS NOT DISTINCT FROM c.city) AS same_home
FROM (SELECT city FROM cities UNION SELECT NULL) c
