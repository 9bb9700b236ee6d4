-- Telemetry lines with the seconds that each one lasts.
SELECT ride_id, heart_rate, power,
    epoch_us(lead(line_time) OVER (PARTITION BY ride_id ORDER BY msg_offset)) - epoch_us(line_time) AS gap,
    CASE WHEN gap BETWEEN 0 AND 30000000 THEN gap / 1e6 ELSE 0 END AS lasts
FROM staged_fields
WHERE is_telemetry AND line_time IS NOT NULL
