-- The map cells in which each user spends most nights and most working days.
WITH classified AS (
    SELECT user_id, local_time::DATE AS day, floor(latitude * 100)::INT AS cell_lat, floor(longitude * 100)::INT AS cell_lon,
           CASE WHEN hour(local_time) >= 20 OR hour(local_time) <= 6 THEN 'home'
                WHEN hour(local_time) BETWEEN 9 AND 16 AND isodow(local_time) <= 5 THEN 'work' END AS kind
    FROM {located_events}
), best AS MATERIALIZED (
    SELECT *, (cell_lat + 0.5) / 100 AS latitude, (cell_lon + 0.5) / 100 AS longitude
    FROM (SELECT user_id, kind, cell_lat, cell_lon, count(DISTINCT day) AS days, count(*) AS events FROM classified GROUP BY ALL)
    QUALIFY row_number() OVER (PARTITION BY user_id, kind ORDER BY days DESC, events DESC, cell_lat, cell_lon) = 1
)
SELECT user_id, h.cell_lat AS home_cell_lat, h.cell_lon AS home_cell_lon, h.days AS home_days,
       w.cell_lat AS work_cell_lat, w.cell_lon AS work_cell_lon, w.days AS work_days, {km h w} AS commute_km
FROM (FROM best WHERE kind = 'home') h
FULL JOIN (FROM best WHERE kind = 'work') w USING (user_id)
