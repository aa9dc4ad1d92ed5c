-- Core users, the lowest core user that each can reach, and the users on their edges.
WITH RECURSIVE neighbours AS (SELECT user_left, user_right FROM {user_distances} WHERE distance_km <= 1),
cores AS (SELECT user_left AS user_id FROM neighbours GROUP BY user_left HAVING count(*) >= 4),
reached(user_id, origin) AS (
    SELECT user_id, user_id FROM cores
    UNION
    SELECT n.user_right, r.origin FROM reached r JOIN cores USING (user_id) JOIN neighbours n ON n.user_left = r.user_id
)
SELECT user_id, user_id IN (SELECT user_id FROM cores) AS is_core, min(origin) AS cluster_id
FROM {last_positions} positions
LEFT JOIN reached USING (user_id)
GROUP BY user_id
