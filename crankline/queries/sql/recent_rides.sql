SELECT ride_id, start_time, total_duration, gender, age, total_power_kilojoules
FROM rides JOIN riders USING (user_id)
WHERE start_time > TIMESTAMP '2024-01-28'
ORDER BY ride_id
