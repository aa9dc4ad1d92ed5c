-- The measures that add up, by week and by month.
SELECT * EXCLUDE (week_active_user) FROM {zone_events}
