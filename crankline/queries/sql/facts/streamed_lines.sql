-- What stream_stage_logs returns, but for the ride ids that it chooses.
SELECT bike_id, msg_offset, ride_no, log FROM finished_lines
