SELECT * FROM staged_rides ANTI JOIN rides USING (ride_id, user_id)
