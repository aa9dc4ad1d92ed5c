-- Each user's ten best suggestions.
WITH pairs AS {recommended_pairs},
edges AS {contact_edges},
mutual AS (
    SELECT a.user_left AS user_id, b.user_left AS candidate_id, count(*) AS contacts
    FROM edges a
    JOIN edges b USING (user_right)
    GROUP BY ALL
), candidates AS (
    SELECT user_left AS user_id, user_right AS candidate_id, shared_channels, distance_km FROM pairs
    UNION ALL
    SELECT user_right, user_left, shared_channels, distance_km FROM pairs
)
SELECT user_id, candidate_id,
       row_number() OVER (PARTITION BY user_id
           ORDER BY coalesce(contacts, 0) DESC, shared_channels DESC, candidate_id)::INT AS suggestion_rank,
       coalesce(contacts, 0) AS mutual_contacts, shared_channels, distance_km
FROM candidates
LEFT JOIN mutual USING (user_id, candidate_id)
QUALIFY suggestion_rank <= 10
