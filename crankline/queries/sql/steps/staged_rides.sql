SELECT ride_id, * EXCLUDE (ride_id, bike_id, ride_no, line_count) FROM complete_rides WHERE ride_id IS NOT NULL
