-- The measures that add up.
SELECT * EXCLUDE (week_active_user) FROM {zone_weeks}
