-- Every message from its sender's side and from its recipient's.
WITH messages AS {direct_messages},
sides AS (
    SELECT user_id AS user_left, recipient_id AS user_right, true AS outgoing, time_utc FROM messages
    UNION ALL
    SELECT recipient_id, user_id, false, time_utc FROM messages
)
SELECT user_left, user_right, count(*) FILTER (outgoing) AS sent, count(*) FILTER (NOT outgoing) AS received,
       min(time_utc) AS first_at, max(time_utc) AS last_at
FROM sides
GROUP BY ALL
