SELECT ride_id, arg_min(age, msg_offset) AS age FROM staged_fields WHERE age IS NOT NULL GROUP BY ride_id
