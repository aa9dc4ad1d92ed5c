-- Defects per daily load.
WITH checked AS (SELECT *, count(*) AS copies FROM geo_events GROUP BY ALL)
SELECT load_date,
       sum(copies)::BIGINT AS row_count,
       count(*) AS events,
       count(*) FILTER (latitude IS NULL AND longitude IS NULL) AS no_position,
       count(*) FILTER ((latitude IS NOT NULL OR longitude IS NOT NULL)
                        AND (abs(latitude) <= 90 AND abs(longitude) <= 180) IS NOT TRUE) AS bad_position,
       count(*) FILTER (event_type NOT IN ('message', 'reaction', 'subscription', 'registration')) AS unknown_type,
       count(*) FILTER (timezone NOT IN {iana_zones}) AS bad_timezone,
       count(*) FILTER (load_date > time_utc::DATE) AS late,
       greatest(max(load_date - time_utc::DATE), 0)::INT AS max_days_late
FROM checked
GROUP BY load_date
