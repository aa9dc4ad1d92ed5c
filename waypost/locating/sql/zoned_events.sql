-- Every event with its nearest city, or null, found by trying them all.
WITH nearest AS (
    SELECT e.event_id, min(struct_pack(km := {km e c}, city := c.city, zone := c.timezone)) AS best
    FROM {positioned_events} e, {listed_centres} c
    GROUP BY e.event_id
), zoned AS (
    SELECT e.* REPLACE (coalesce(e.timezone, best.zone) AS timezone), best.city AS city, best.km AS centre_km
    FROM {distinct_events} e
    LEFT JOIN nearest USING (event_id)
)
SELECT e.*, timezone(z.name, timezone('UTC', e.time_utc)) AS local_time
FROM zoned e
LEFT JOIN {iana_zones} z ON z.name = e.timezone
