-- Every two channels with a common member.
WITH members AS {channel_members}
SELECT a.channel_id AS channel_left, b.channel_id AS channel_right, count(*) AS shared_members,
       a.channel_size AS left_members, b.channel_size AS right_members,
       count(*) / (a.channel_size + b.channel_size - count(*)) AS jaccard
FROM members a
JOIN members b ON b.user_id = a.user_id AND a.channel_id < b.channel_id
GROUP BY a.channel_id, b.channel_id, a.channel_size, b.channel_size
