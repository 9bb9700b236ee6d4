SELECT bike_id, count(DISTINCT ride_id) AS staged_rides, coalesce(max(ride_id), 0) AS last_ride_id,
    count(DISTINCT msg_offset) FILTER (ride_id = latest) AS last_ride_lines, max(msg_offset) AS last_offset
FROM (SELECT bike_id FROM staged_logs UNION SELECT bike_id FROM bike_messages)
LEFT JOIN (SELECT *, max(ride_id) OVER (PARTITION BY bike_id) AS latest FROM staged_logs) USING (bike_id)
GROUP BY bike_id
