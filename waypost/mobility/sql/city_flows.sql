-- Moves per month, origin and destination.
WITH flows AS (
    SELECT date_trunc('month', time_utc)::DATE AS month_start, previous_city AS from_city, city AS to_city,
           count(*) AS moves, count(DISTINCT user_id) AS travellers
    FROM {city_changes}
    GROUP BY ALL
)
SELECT *, moves / sum(moves) OVER (PARTITION BY month_start, from_city) AS share FROM flows
