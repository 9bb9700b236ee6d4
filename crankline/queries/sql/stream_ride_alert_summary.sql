SELECT bike_id, ride_no, count(*) AS line_count, count(*) FILTER (verdict = 'low') AS low_alerts,
    count(*) FILTER (verdict = 'high') AS high_alerts,
    min(msg_offset) FILTER (verdict IN ('low', 'high')) AS first_alert_offset
FROM finished_lines LEFT JOIN judged_readings USING (bike_id, msg_offset)
GROUP BY bike_id, ride_no
