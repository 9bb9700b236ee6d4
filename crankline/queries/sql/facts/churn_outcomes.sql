-- What predict_rider_churn returns, but for its probability.
SELECT user_id, count(DISTINCT ride_id) FILTER (is_past) AS recent_rides,
    max(start_time) FILTER (is_past) AS last_start, bool_and(is_past) AS churned
FROM (SELECT *, start_time < TIMESTAMP '2024-01-17' AS is_past FROM rides)
WHERE start_time >= TIMESTAMP '2023-12-20' AND start_time < TIMESTAMP '2024-01-31'
GROUP BY user_id
HAVING bool_or(is_past)
