-- The true numbers that the peer sketches estimate.
WITH members AS {channel_members}
SELECT a.user_id, count(DISTINCT channel_id) AS channels, count(DISTINCT b.user_id) - 1 AS peers
FROM members a
JOIN members b USING (channel_id)
GROUP BY a.user_id
