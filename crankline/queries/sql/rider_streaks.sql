WITH days AS (SELECT DISTINCT user_id, start_time::DATE AS day FROM rides WHERE start_time < TIMESTAMP '2024-01-31'),
runs AS (
    SELECT user_id, count(*)::INT AS length, min(day) AS first_day, bool_or(day = DATE '2024-01-30') AS is_current
    FROM (SELECT *, day - (row_number() OVER (PARTITION BY user_id ORDER BY day))::INT AS run FROM days)
    GROUP BY user_id, run
)
SELECT user_id, sum(length)::INT AS active_days, max(length) AS longest_streak,
    first(first_day ORDER BY length DESC, first_day) AS longest_start, max(if(is_current, length, 0)) AS current_streak
FROM runs
GROUP BY user_id
