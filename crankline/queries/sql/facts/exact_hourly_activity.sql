-- The true counts behind stream_approx_hourly_riders.
SELECT date_trunc('hour', received_at) AS hour_start, count(DISTINCT bike_id) AS active_bikes,
    count(DISTINCT user_id) FILTER (is_sign_in) AS active_riders
FROM message_fields
GROUP BY hour_start
