-- Nearby users who share a channel.
SELECT user_left, user_right, distance_km, count(*) AS shared_channels
FROM {member_pairs} members
JOIN {nearby_pairs} nearby USING (user_left, user_right)
GROUP BY ALL
