SELECT user_id, name, gender, date_of_birth, age, height_cm, weight_kg, address, email_address,
    account_created, bike_serial, original_source
FROM staged_fields ANTI JOIN riders USING (user_id)
WHERE is_system AND user_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ride_id, msg_offset) = 1
