SELECT ride_id, msg_offset, is_start AS is_new_ride, contains(log, 'INFO') AS is_info, is_system,
    line_time, user_id, duration_secs, resistance, heart_rate, rpm, power
FROM staged_fields
