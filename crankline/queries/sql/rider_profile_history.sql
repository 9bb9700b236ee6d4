WITH flagged AS (
    SELECT user_id, ride_id, msg_offset, name, address, email_address, weight_kg,
        (name, address, email_address, weight_kg)
            IS DISTINCT FROM lag((name, address, email_address, weight_kg)) OVER in_order AS is_change
    FROM staged_fields
    WHERE is_system AND user_id IS NOT NULL
    WINDOW in_order AS (PARTITION BY user_id ORDER BY ride_id, msg_offset)
),
numbered AS (
    SELECT *, (count(*) FILTER (is_change) OVER (PARTITION BY user_id ORDER BY ride_id, msg_offset))::INT AS version_no
    FROM flagged
)
SELECT user_id, version_no, name, address, email_address, weight_kg, min(ride_id) AS from_ride_id,
    lead(min(ride_id)) OVER (PARTITION BY user_id ORDER BY version_no) AS to_ride_id, count(*) AS record_count
FROM numbered
GROUP BY user_id, version_no, name, address, email_address, weight_kg
