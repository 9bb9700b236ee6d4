SELECT bike_id, date_trunc('minute', line_time) AS minute_start, count(*) AS readings,
    count(*) FILTER (hrt = 0) AS dropouts, avg(heart_rate) AS mean_heart_rate, max(heart_rate) AS max_heart_rate,
    avg(rpm) AS mean_rpm, avg(power) AS mean_power
FROM message_fields
WHERE is_telemetry AND line_time IS NOT NULL
GROUP BY bike_id, minute_start
