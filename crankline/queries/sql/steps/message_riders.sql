-- Riders of finished rides who are not stored yet, as first received.
SELECT user_id, name, gender, date_of_birth, age, height_cm, weight_kg, address, email_address,
    account_created, bike_serial, original_source
FROM finished_lines ANTI JOIN riders USING (user_id)
WHERE is_system AND user_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY received_at, bike_id, msg_offset) = 1
