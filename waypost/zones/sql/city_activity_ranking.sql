-- Cities by messages, reactions and subscriptions.
WITH counts AS (
    SELECT city, count(*) FILTER (event_type = 'message') AS messages, count(reaction_id) AS reactions,
           count(subscription_id) AS subscriptions, count(DISTINCT user_id) AS users,
           messages + reactions + subscriptions AS activity
    FROM {located_events}
    GROUP BY city
)
SELECT *, rank() OVER (ORDER BY activity DESC)::INT AS activity_rank FROM counts
