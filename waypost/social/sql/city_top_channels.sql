-- Each city's ten largest channels.
SELECT act_city AS city, channel_id, count(*) AS members,
       row_number() OVER (PARTITION BY act_city ORDER BY count(*) DESC, channel_id)::INT AS channel_rank,
       count(*) / sum(count(*)) OVER (PARTITION BY channel_id) AS local_share
FROM {channel_members} memberships
JOIN {current_city} users USING (user_id)
GROUP BY act_city, channel_id
QUALIFY channel_rank <= 10
