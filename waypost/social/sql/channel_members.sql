-- Users with a subscription event, per channel.
SELECT channel_id, user_id, count(*) AS subscriptions, min(time_utc) AS first_subscribed_at,
       max(time_utc) AS last_subscribed_at, count(*) OVER (PARTITION BY channel_id) AS channel_size
FROM {subscription_events}
WHERE channel_id IS NOT NULL
GROUP BY channel_id, user_id
