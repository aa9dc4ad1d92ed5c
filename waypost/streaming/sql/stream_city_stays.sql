-- Every stay, the latest long one marked.
SELECT user_id, first_event_id, city, arrived_at, ended_at,
       stay_no IS NOT DISTINCT FROM max(if(is_long, stay_no, NULL)) OVER (PARTITION BY user_id) AS is_home
FROM {runs}
