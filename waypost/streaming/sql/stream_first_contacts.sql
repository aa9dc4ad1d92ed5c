-- Each pair's first message, and the first in the other direction.
WITH messages AS {direct_messages},
openers AS (
    SELECT * FROM messages
    QUALIFY row_number() OVER (PARTITION BY user_left, user_right ORDER BY time_utc, event_id) = 1
)
SELECT o.user_left, o.user_right, o.user_id AS initiator_id, o.time_utc AS first_at, min(r.time_utc) AS answered_at
FROM openers o
LEFT JOIN messages r ON r.user_id = o.recipient_id AND r.recipient_id = o.user_id
GROUP BY ALL
