SELECT * FROM message_rides
