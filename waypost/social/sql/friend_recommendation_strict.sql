-- The friend rule over channels that both users subscribed to more than once.
SELECT user_left, user_right, count(*) AS shared_channels, distance_km
FROM {member_pairs} members
JOIN {uncontacted_pairs} strangers USING (user_left, user_right)
WHERE subscriptions >= 2
GROUP BY ALL
