SELECT start_time::DATE AS ride_date, count(DISTINCT ride_id) AS rides,
    count(DISTINCT ride_id) FILTER (msg_offset IS NOT NULL) AS still_staged,
    count(DISTINCT (ride_id, msg_offset)) FILTER (msg_offset IS NOT NULL) AS staged_lines
FROM rides SEMI JOIN riders USING (user_id) LEFT JOIN staged_logs USING (ride_id)
WHERE start_time >= TIMESTAMP '2024-01-24'
GROUP BY ride_date
