SELECT bike_id, received_at::DATE AS usage_date, count(*) AS messages, count(*) FILTER (is_start) AS rides_started,
    count(DISTINCT user_id) FILTER (is_sign_in) AS riders, count(hrt) FILTER (is_telemetry) AS pulse_readings,
    avg((hrt = 0)::INT) FILTER (is_telemetry) AS dropout_share, coalesce(sum(power), 0) / 1000 AS kilojoules
FROM message_fields
GROUP BY bike_id, usage_date
