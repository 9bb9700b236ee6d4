SELECT ride_id, msg_offset, heart_rate, power, start_time, end_time, total_duration, max_heart_rate_bpm,
    min_heart_rate_bpm, avg_heart_rate_bpm, avg_resistance, avg_rpm, total_power_kilojoules
FROM staged_fields JOIN ride_figures USING (ride_id)
