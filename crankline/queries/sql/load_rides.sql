SELECT * FROM unloaded_rides
