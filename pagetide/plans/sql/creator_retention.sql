WITH creations AS (
    SELECT user_id, event_time::DATE AS day, min(day) OVER (PARTITION BY user_id) AS cohort_date
    FROM {{archive}}
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL AND is_bot IS NOT true
),
cohorts AS (
    SELECT cohort_date, count(DISTINCT user_id) AS cohort_users FROM creations GROUP BY cohort_date
)
SELECT
    cohort_date,
    (day - cohort_date)::INTEGER AS days_later,
    count(DISTINCT user_id) AS active_users,
    cohort_users,
    active_users / cohort_users AS retention
FROM creations JOIN cohorts USING (cohort_date)
GROUP BY cohort_date, days_later, cohort_users
