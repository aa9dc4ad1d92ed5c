-- The distance from every user to every other.
WITH positions AS {last_positions}
SELECT a.user_id AS user_left, b.user_id AS user_right, {km a b} AS distance_km
FROM positions a
JOIN positions b ON a.user_id <> b.user_id
