WITH latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY session_uid ORDER BY updated_at DESC) AS rn FROM session_meta
    ) WHERE rn = 1
),
activity AS (
    SELECT DISTINCT user_id, CAST(date_trunc('month', timezone('UTC', connection_time)) AS DATE) AS month
    FROM latest WHERE user_id IS NOT NULL
),
cohorts AS (
    SELECT user_id, min(month) AS cohort_month FROM activity GROUP BY user_id
),
sizes AS (
    SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY cohort_month
)
SELECT c.cohort_month,
       CAST(date_diff('month', c.cohort_month, a.month) AS INTEGER) AS age_months,
       count(*) AS active_users,
       any_value(z.cohort_size) AS cohort_size
FROM activity a JOIN cohorts c USING (user_id) JOIN sizes z ON z.cohort_month = c.cohort_month
GROUP BY 1, 2
