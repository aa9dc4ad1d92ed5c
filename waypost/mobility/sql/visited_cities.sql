-- Users and the cities of their events.
SELECT DISTINCT user_id, city FROM {located_events}
