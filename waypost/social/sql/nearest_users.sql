-- Each user's five nearest others.
SELECT user_left AS user_id, user_right AS neighbour_id,
       row_number() OVER (PARTITION BY user_left ORDER BY round(distance_km * 1000), user_right)::INT AS neighbour_rank,
       round(distance_km * 1000)::BIGINT AS distance_m
FROM {user_distances}
QUALIFY neighbour_rank <= 5
