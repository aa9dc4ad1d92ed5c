-- Each raw row with the closest city whose box holds it.
WITH closest AS (
    SELECT e.event_id, c.city AS act_city, {km e c} AS distance_km
    FROM {distinct_events} e
    JOIN cities c ON abs(e.latitude - c.latitude) < 0.01 AND abs(e.longitude - c.longitude) < 0.01
    QUALIFY row_number() OVER (PARTITION BY e.event_id ORDER BY distance_km, c.city) = 1
)
SELECT event_id, user_id, act_city, distance_km FROM geo_events LEFT JOIN closest USING (event_id)
