SELECT user_id, ride_id, began AS start_time,
    max(ended) OVER (
        PARTITION BY user_id ORDER BY began, ride_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS busy_until,
    (epoch_us(least(ended, busy_until)) - epoch_us(began)) // 1000000 AS overlap_secs
FROM (SELECT user_id, ride_id, min(start_time) AS began, max(end_time) AS ended FROM rides GROUP BY ALL)
WHERE ended BETWEEN began AND began + INTERVAL 24 HOURS
QUALIFY began < busy_until
