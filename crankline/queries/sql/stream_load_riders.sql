SELECT * FROM message_riders
