SELECT ride_id, msg_offset, line_time AS sample_time, heart_rate, rpm, power,
    last_value(if(is_ride, duration_secs, NULL) IGNORE NULLS) OVER so_far AS duration_secs,
    last_value(if(is_ride, resistance, NULL) IGNORE NULLS) OVER so_far AS resistance,
    last_value(user_id IGNORE NULLS) OVER so_far AS user_id
FROM staged_fields
WINDOW so_far AS (PARTITION BY ride_id ORDER BY msg_offset)
QUALIFY is_telemetry
