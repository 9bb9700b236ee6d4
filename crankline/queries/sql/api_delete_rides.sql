SELECT * FROM rides ANTI JOIN delete_requests USING (ride_id)
