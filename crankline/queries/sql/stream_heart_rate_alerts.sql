SELECT bike_id, msg_offset, user_id, name, email_address AS recipient, age, heart_rate,
    40 AS lower_limit, 220 - age AS upper_limit,
    printf(
        '%s, your heart rate was %d bpm. A healthy rate for you is 40 %s. Please consider getting medical help.',
        coalesce(name, 'Rider'), heart_rate, coalesce('to ' || upper_limit, 'or more')
    ) AS message
FROM judged_readings
WHERE verdict IN ('low', 'high')
