SELECT user_id, ride_id, min(start_time) AS start_time, max(total_power_kilojoules) AS kilojoules
FROM rides
GROUP BY user_id, ride_id
