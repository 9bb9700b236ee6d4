SELECT ride_id, msg_offset, heart_rate,
    list_reduce(
        list(heart_rate::DOUBLE) OVER (PARTITION BY ride_id ORDER BY msg_offset),
        lambda average, reading: 0.8 * average + 0.2 * reading
    ) AS smoothed
FROM staged_fields
WHERE is_telemetry AND hrt > 0
