SELECT ride_id, user_id, count(s.start_time) AS stored_rows,
    CASE
        WHEN count(s.start_time) = 0 THEN 'missing'
        WHEN count(e.start_time) = 0 THEN 'unexpected'
        WHEN bool_and(
            abs(s.total_power_kilojoules - e.total_power_kilojoules) < 0.005
            AND s.start_time = e.start_time AND s.end_time = e.end_time AND s.total_duration = e.total_duration
            AND s.max_heart_rate_bpm = e.max_heart_rate_bpm AND s.min_heart_rate_bpm = e.min_heart_rate_bpm
            AND s.avg_heart_rate_bpm = e.avg_heart_rate_bpm AND s.avg_resistance = e.avg_resistance
            AND s.avg_rpm = e.avg_rpm
        ) THEN 'matches'
        ELSE 'differs'
    END AS status
FROM staged_rides AS e
FULL JOIN (SELECT * FROM rides SEMI JOIN staged_logs USING (ride_id)) AS s USING (ride_id, user_id)
GROUP BY ride_id, user_id
