-- The offers with a valid centre and a finite, positive radius.
SELECT * REPLACE (coalesce(valid_to, 'infinity') AS valid_to)
FROM partner_offers
WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND radius_km > 0 AND isfinite(radius_km)
