-- Every stay with its length.
SELECT user_id, stay_no, city, arrived_at, ended_at, seconds / 86400 AS days_in_city, is_open, is_long FROM {runs}
