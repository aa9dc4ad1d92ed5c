-- Three consecutive stays that at least two users have made.
WITH stays AS {runs}
SELECT a.city AS first_city, b.city AS second_city, c.city AS third_city,
       count(*) AS journeys, count(DISTINCT a.user_id) AS travellers
FROM stays a
JOIN stays b ON b.user_id = a.user_id AND b.stay_no = a.stay_no + 1
JOIN stays c ON c.user_id = a.user_id AND c.stay_no = a.stay_no + 2
GROUP BY ALL
HAVING travellers >= 2
