SELECT ride_id, msg_offset, has_record, user_id, name, gender, date_of_birth, age, height_cm, weight_kg,
    address, email_address, account_created, bike_serial, original_source
FROM staged_fields
WHERE is_system
