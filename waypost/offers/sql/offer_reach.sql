-- The events and users under each offer.
SELECT offer_id, partner_id, count(event_id) AS events, count(DISTINCT user_id) AS users, min(time_utc) AS first_at
FROM partner_offers
LEFT JOIN {event_offers} matches USING (offer_id)
GROUP BY ALL
