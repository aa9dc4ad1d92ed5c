-- The sizes of the three marts.
SELECT 'user_profile' AS mart, count(*) AS row_count FROM {current_city}
UNION ALL
SELECT 'zone_events', count(*) FROM {zone_weeks}
UNION ALL
SELECT 'friend_recommendation', count(*) FROM {recommended_pairs}
