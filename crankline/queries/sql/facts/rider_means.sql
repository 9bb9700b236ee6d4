-- What rider_segments returns, but for the segment.
SELECT user_id, avg(avg_resistance) AS mean_resistance, avg(avg_rpm) AS mean_rpm,
    avg(avg_heart_rate_bpm) AS mean_heart_rate
FROM (SELECT DISTINCT * FROM rides)
GROUP BY user_id
