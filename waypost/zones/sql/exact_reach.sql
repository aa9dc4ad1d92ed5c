-- The true numbers that the reach sketches estimate.
SELECT city, period, count(*) AS events, count(DISTINCT user_id) AS users
FROM (SELECT *, unnest([strftime(time_utc, '%Y-%m'), strftime(time_utc, '%Y'), 'all']) AS period FROM {located_events})
GROUP BY ALL
