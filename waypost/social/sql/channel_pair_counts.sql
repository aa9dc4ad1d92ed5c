-- Each channel's pairs, counted one by one.
WITH listed AS (
    SELECT p.channel_id, p.user_left, c.user_left IS NOT NULL AS contacted
    FROM {member_pairs} p
    LEFT JOIN {contact_pairs} c ON c.user_left = p.user_left AND c.user_right = p.user_right
)
SELECT channel_id, channel_size AS members, count(user_left) AS pairs,
       count(*) FILTER (contacted) AS contacted_pairs, count(*) FILTER (NOT contacted) AS uncontacted_pairs
FROM (SELECT DISTINCT channel_id, channel_size FROM {channel_members})
LEFT JOIN listed USING (channel_id)
GROUP BY ALL
