-- The stays of at least 27 days.
SELECT * EXCLUDE (is_long) FROM {city_stays} WHERE is_long
