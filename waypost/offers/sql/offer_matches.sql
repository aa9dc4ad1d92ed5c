-- Each user's three nearest offers on 1 February 2025.
WITH matches AS (
    SELECT p.user_id, o.offer_id, o.partner_id, round({km p o} * 1000)::BIGINT AS distance_m
    FROM {last_positions} p
    JOIN {usable_offers} o ON {km p o} <= o.radius_km
    WHERE o.valid_from <= '2025-02-01' AND o.valid_to > '2025-02-01'
)
SELECT user_id, offer_id, partner_id,
       row_number() OVER (PARTITION BY user_id ORDER BY distance_m, offer_id)::INT AS offer_rank, distance_m
FROM matches
QUALIFY offer_rank <= 3
