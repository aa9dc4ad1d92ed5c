-- Each weekly row plus all earlier ones of its zone.
WITH weeks AS {zone_weeks}
SELECT w.zone_id, w.year, w.month, w.week, w.week_start,
       sum(e.week_event)::BIGINT AS running_event, sum(e.week_message)::BIGINT AS running_message,
       sum(e.week_reaction)::BIGINT AS running_reaction, sum(e.week_subscription)::BIGINT AS running_subscription,
       sum(e.week_user)::BIGINT AS running_user
FROM weeks w
JOIN weeks e ON e.zone_id IS NOT DISTINCT FROM w.zone_id
WHERE (e.year, e.month, e.week_start) <= (w.year, w.month, w.week_start)
GROUP BY ALL
