-- Where each user was last seen, and what the clock showed.
SELECT user_id, city AS act_city, local_time FROM {last_located_events}
