SELECT *, 220 - coalesce(age, 0) AS upper_limit,
    CASE
        WHEN heart_rate > upper_limit OR heart_rate BETWEEN 1 AND 39 THEN 'danger'
        WHEN heart_rate IS NOT NULL THEN 'success'
    END AS status
FROM (
    SELECT bike_id,
        unnest(arg_max({'name': name, 'gender': gender, 'age': age}, msg_offset)
            FILTER (is_sign_in AND name IS NOT NULL)),
        arg_max(duration_secs, msg_offset) FILTER (is_ride) AS duration_secs,
        arg_max(hrt, msg_offset) FILTER (is_telemetry) AS heart_rate
    FROM message_fields
    WHERE log IS NOT NULL
    GROUP BY bike_id
)
