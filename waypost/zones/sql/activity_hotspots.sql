-- The 100 cells with most users.
WITH cells AS (
    SELECT floor(latitude * 100)::INT AS cell_lat, floor(longitude * 100)::INT AS cell_lon,
           count(DISTINCT user_id) AS users,
           count(*) FILTER (event_type = 'message') AS messages,
           count(*) FILTER (event_type = 'reaction') AS reactions,
           count(*) FILTER (event_type = 'subscription') AS subscriptions
    FROM {positioned_events}
    WHERE event_type IN ('message', 'reaction', 'subscription')
    GROUP BY ALL
)
SELECT *, row_number() OVER (ORDER BY users DESC, messages + reactions + subscriptions DESC, cell_lat, cell_lon)::INT
          AS hotspot_rank
FROM cells
QUALIFY hotspot_rank <= 100
