-- Runs of long stays in one city.
WITH marked AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY stay_no)
              - row_number() OVER (PARTITION BY user_id, city ORDER BY stay_no) AS run
    FROM {runs}
    WHERE is_long
), periods AS (
    SELECT user_id, city AS home_city, min(arrived_at) AS valid_from FROM marked GROUP BY user_id, city, run
)
SELECT user_id, row_number() OVER history AS period_no, home_city, valid_from, lead(valid_from) OVER history AS valid_to
FROM periods
WINDOW history AS (PARTITION BY user_id ORDER BY valid_from)
