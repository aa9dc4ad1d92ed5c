-- Every two members of every channel.
WITH members AS {channel_members}
SELECT a.channel_id, a.user_id AS user_left, b.user_id AS user_right,
       least(a.subscriptions, b.subscriptions) AS subscriptions
FROM members a
JOIN members b ON b.channel_id = a.channel_id AND a.user_id < b.user_id
