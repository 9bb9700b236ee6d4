-- The figures of staged rides, by ride_id, and of finished rides among the messages, by bike_id and ride_no.
SELECT ride_id, bike_id, ride_no, user_ids,
    make_timestamp((round_even(epoch_us(first_time) / 1e6, 0))::BIGINT * 1000000) AS start_time,
    make_timestamp((round_even(epoch_us(last_time) / 1e6, 0))::BIGINT * 1000000) AS end_time,
    CASE secs // 86400 WHEN 0 THEN '' WHEN 1 THEN '1 day, ' ELSE (secs // 86400) || ' days, ' END
        || printf('%d:%02d:%02d', secs // 3600 % 24, secs // 60 % 60, secs % 60) AS total_duration,
    max_heart_rate_bpm, min_heart_rate_bpm, avg_heart_rate_bpm, avg_resistance, avg_rpm,
    ((units + 499999999 + units // 1000000000 % 2) // 1000000000)::DOUBLE / 100 AS total_power_kilojoules,
    line_count
FROM (
    SELECT ride_id, CASE WHEN ride_id IS NULL THEN bike_id END AS bike_id, ride_no,
        list(DISTINCT user_id) FILTER (user_id IS NOT NULL) AS user_ids,
        min(line_time) AS first_time, max(line_time) AS last_time, max(duration_secs) AS secs,
        max(heart_rate) AS max_heart_rate_bpm, min(heart_rate) AS min_heart_rate_bpm,
        trunc(avg(heart_rate))::INT AS avg_heart_rate_bpm,
        trunc(avg(resistance))::INT AS avg_resistance, trunc(avg(rpm))::INT AS avg_rpm,
        coalesce(sum(power_units), 0) AS units, count(*) AS line_count
    FROM (SELECT * FROM staged_fields UNION ALL BY NAME SELECT * FROM finished_lines)
    GROUP BY 1, 2, 3
)
