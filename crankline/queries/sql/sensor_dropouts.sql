SELECT ride_id, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset, count(*) AS readings,
    nullif(max(previous), 0) AS heart_rate_before, nullif(max(following), 0) AS heart_rate_after
FROM (
    SELECT *, lag(hrt) OVER in_order AS previous, lead(hrt) OVER in_order AS following,
        count(heart_rate) OVER in_order AS run
    FROM staged_fields
    WHERE is_telemetry AND hrt IS NOT NULL
    WINDOW in_order AS (PARTITION BY ride_id ORDER BY msg_offset)
)
WHERE hrt = 0
GROUP BY ride_id, run
