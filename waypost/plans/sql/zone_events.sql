-- The zone mart.
SELECT *,
       sum(week_event) OVER period::BIGINT AS month_event,
       sum(week_message) OVER period::BIGINT AS month_message,
       sum(week_reaction) OVER period::BIGINT AS month_reaction,
       sum(week_subscription) OVER period::BIGINT AS month_subscription,
       sum(week_user) OVER period::BIGINT AS month_user
FROM {zone_weeks}
WINDOW period AS (PARTITION BY zone_id, year, month)
