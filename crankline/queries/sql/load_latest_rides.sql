SELECT *, NOT EXISTS (SELECT 1 FROM riders WHERE riders.user_id = loaded.user_id) AS new_rider
FROM unloaded_rides AS loaded
WHERE ride_id IN (SELECT max(ride_id) FROM staged_logs GROUP BY bike_id)
