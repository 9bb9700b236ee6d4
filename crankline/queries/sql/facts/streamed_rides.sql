-- What stream_load_rides returns, but for the ride ids that it chooses.
SELECT * EXCLUDE (line_count) FROM message_rides
