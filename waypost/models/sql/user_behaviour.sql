-- The counts by which users are segmented.
SELECT user_id, count(*) FILTER (event_type = 'message') AS messages, count(reaction_id) AS reactions,
       count(subscription_id) AS subscriptions, count(DISTINCT city) AS travel_count
FROM {zoned_events}
GROUP BY user_id
