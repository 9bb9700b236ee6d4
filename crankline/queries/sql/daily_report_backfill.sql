WITH covered AS (
    SELECT * FROM report_runs LEFT JOIN rides
        ON start_time > fired_at - INTERVAL 24 HOURS AND start_time <= fired_at
),
people AS (
    SELECT run_id, count(DISTINCT (user_id, name)) AS riders FROM covered JOIN riders USING (user_id) GROUP BY run_id
)
SELECT run_id, fired_at, count(ride_id) AS number_of_rides, coalesce(max(riders), 0) AS number_of_riders,
    avg(avg_heart_rate_bpm) AS mean_heart_rate, coalesce(sum(total_power_kilojoules), 0) AS total_kilojoules
FROM covered LEFT JOIN people USING (run_id)
GROUP BY run_id, fired_at
