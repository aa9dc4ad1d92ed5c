-- The lowest id that reaches each user. An id need not travel past a lower one.
WITH RECURSIVE edges AS {contact_edges},
reached(user_id, origin) AS (
    SELECT user_id, user_id FROM (SELECT user_id FROM geo_events UNION SELECT user_left FROM edges)
    UNION
    SELECT user_right, origin FROM reached JOIN edges ON user_left = user_id WHERE origin < user_right
)
SELECT user_id, min(origin) AS component_id, count(*) OVER (PARTITION BY min(origin)) AS component_size
FROM reached
GROUP BY user_id
