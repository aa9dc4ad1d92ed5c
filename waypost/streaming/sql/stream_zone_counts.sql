-- Activity per zone and day.
SELECT city AS zone_id, time_utc::DATE AS event_date, count(*) AS events,
       count(*) FILTER (event_type = 'message') AS messages,
       count(reaction_id) AS reactions, count(subscription_id) AS subscriptions, count(registration_id) AS registrations
FROM {zoned_events}
GROUP BY ALL
