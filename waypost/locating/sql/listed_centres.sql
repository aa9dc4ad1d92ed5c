-- The cities with a valid centre.
SELECT * FROM cities WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
