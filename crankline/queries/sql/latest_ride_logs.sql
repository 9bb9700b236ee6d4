SELECT DISTINCT ride_id, bike_id, msg_offset, log
FROM staged_logs
WHERE ride_id IN (SELECT max(ride_id) FROM staged_logs GROUP BY bike_id)
