-- Messages from one user to another.
SELECT *, least(user_id, recipient_id) AS user_left, greatest(user_id, recipient_id) AS user_right
FROM {distinct_events}
WHERE event_type = 'message' AND recipient_id <> user_id
