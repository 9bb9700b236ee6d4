SELECT bike_id, ride_no, * EXCLUDE (ride_id, bike_id, ride_no) FROM complete_rides WHERE ride_id IS NULL
