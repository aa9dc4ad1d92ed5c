-- Distinct users per zone, month and week.
SELECT zone_id, year, month, week, week_start, week_active_user FROM {zone_weeks}
