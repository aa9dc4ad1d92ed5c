-- Events by their city under the old and the new list.
WITH rezoned AS (WITH cities AS {ingest_cities} SELECT * FROM {zoned_events})
SELECT a.city AS old_city, b.city AS new_city, a.city IS DISTINCT FROM b.city AS changed,
       count(*) AS events, count(DISTINCT a.user_id) AS users
FROM {zoned_events} a
JOIN rezoned b USING (event_id)
WHERE abs(a.latitude) <= 90 AND abs(a.longitude) <= 180
GROUP BY ALL
