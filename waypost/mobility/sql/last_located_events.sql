-- Each user's last event that has a city.
SELECT * FROM {located_events} QUALIFY place = max(place) OVER (PARTITION BY user_id)
