-- Unbroken runs in one city. Within a run, an event's place overall and its place in that city differ by a constant.
WITH marked AS (
    SELECT *, place - row_number() OVER (PARTITION BY user_id, city ORDER BY place) AS run FROM {located_events}
), grouped AS (
    SELECT user_id, city, min(place) AS first_place, arg_min(event_id, place) AS first_event_id,
           min(time_utc) AS arrived_at, max(time_utc) AS last_seen_at
    FROM marked
    GROUP BY user_id, city, run
), ended AS (
    SELECT user_id, row_number() OVER history AS stay_no, first_event_id, city, arrived_at,
           coalesce(lead(arrived_at) OVER history, last_seen_at) AS ended_at, lead(city) OVER history IS NULL AS is_open
    FROM grouped
    WINDOW history AS (PARTITION BY user_id ORDER BY first_place)
)
SELECT *, date_sub('second', arrived_at, ended_at) AS seconds, seconds >= 27 * 86400 AS is_long FROM ended
