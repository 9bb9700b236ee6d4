SELECT * FROM line_fields WHERE ride_id IS NULL
