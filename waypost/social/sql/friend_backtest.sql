-- The nearby strangers of 1 November 2024, and whether they have written since.
WITH past AS (SELECT * FROM geo_events WHERE time_utc < '2024-11-01'),
strangers AS (
    WITH geo_events AS (SELECT * FROM past)
    SELECT user_left, user_right, shared_channels IS NOT NULL AS shares_channel
    FROM {uncontacted_pairs} nearby
    LEFT JOIN {channel_pairs} sharing USING (user_left, user_right)
)
SELECT shares_channel, count(*) AS pairs, count(c.user_left) AS converted, converted / pairs AS conversion_rate
FROM strangers s
LEFT JOIN {contact_pairs} c ON c.user_left = s.user_left AND c.user_right = s.user_right
GROUP BY shares_channel
