WITH weeks AS (
    SELECT user_id, date_trunc('week', start_time)::DATE AS week, min(week) OVER (PARTITION BY user_id) AS cohort_week
    FROM rides
    WHERE start_time < TIMESTAMP '2024-01-31' AND end_time <= start_time + INTERVAL 24 HOURS
)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_since, count(DISTINCT user_id) AS active_riders,
    cohort_size, active_riders / cohort_size AS retention
FROM weeks
JOIN (SELECT cohort_week, count(DISTINCT user_id) AS cohort_size FROM weeks GROUP BY cohort_week) USING (cohort_week)
GROUP BY cohort_week, weeks_since, cohort_size
