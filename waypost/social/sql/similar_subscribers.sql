-- Every pair with three shared channels and a Jaccard index of a half.
WITH sizes AS (SELECT user_id, count(*) AS channels FROM {channel_members} GROUP BY user_id),
shared AS (SELECT user_left, user_right, count(*) AS shared_channels FROM {member_pairs} GROUP BY ALL)
SELECT shared.*, shared_channels / (a.channels + b.channels - shared_channels) AS jaccard
FROM shared
JOIN sizes a ON a.user_id = user_left
JOIN sizes b ON b.user_id = user_right
WHERE shared_channels >= 3 AND jaccard >= 0.5
