-- The city of each user's latest long stay.
SELECT user_id, arg_max(city, stay_no) AS home_city FROM {runs} WHERE is_long GROUP BY user_id
