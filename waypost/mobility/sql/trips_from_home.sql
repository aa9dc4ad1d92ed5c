-- Stays away from home, grouped by the stay at home that came before them.
WITH stays AS (SELECT * FROM {runs} runs JOIN {home_city} homes USING (user_id)),
at_home AS (SELECT * FROM stays WHERE city = home_city),
stops AS (
    SELECT s.user_id, s.home_city, h.stay_no AS left_from, s.city,
           min(s.stay_no) AS first_stay, max(s.stay_no) AS last_stay, min(s.arrived_at) AS arrived_at
    FROM stays s
    ASOF JOIN at_home h ON h.user_id = s.user_id AND h.stay_no < s.stay_no
    WHERE s.city <> s.home_city
    GROUP BY ALL
), trips AS (
    SELECT user_id, home_city, left_from, max(last_stay) AS last_stay, min(arrived_at) AS started_at,
           list(city ORDER BY first_stay) AS route
    FROM stops
    GROUP BY ALL
)
SELECT t.user_id, row_number() OVER (PARTITION BY t.user_id ORDER BY t.left_from) AS trip_no, t.home_city, t.started_at,
       h.arrived_at AS returned_at, t.route
FROM trips t
LEFT JOIN at_home h ON h.user_id = t.user_id AND h.stay_no = t.last_stay + 1
