SELECT bike_id, msg_offset, heart_rate, sign_in_offset, user_id, age, verdict FROM judged_readings
