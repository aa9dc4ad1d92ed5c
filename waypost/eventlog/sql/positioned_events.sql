-- The events with a valid position. NaN sorts above every number, so it fails the test as null does.
SELECT * FROM {distinct_events} WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
