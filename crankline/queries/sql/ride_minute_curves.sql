SELECT ride_id, minute_no, count(*) AS line_count, avg(heart_rate) AS mean_heart_rate,
    max(heart_rate) AS max_heart_rate, avg(rpm) AS mean_rpm, avg(resistance) AS mean_resistance,
    avg(power) AS mean_power
FROM (
    SELECT *, (epoch_us(line_time) - epoch_us(min(line_time) OVER (PARTITION BY ride_id))) // 60000000 AS minute_no
    FROM staged_fields
    WHERE (is_ride OR is_telemetry) AND line_time IS NOT NULL
)
GROUP BY ride_id, minute_no
