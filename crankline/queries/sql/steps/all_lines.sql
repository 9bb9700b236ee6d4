-- Distinct staged lines, which have a ride_id, and distinct messages, which have none.
SELECT *, CASE WHEN json_valid(braces) THEN braces END AS record
FROM (
    SELECT *, regexp_extract(log, '(?s)data = (\{.*\})', 1) AS braces
    FROM (
        SELECT DISTINCT ride_id, bike_id, msg_offset, NULL::TIMESTAMP AS received_at, log FROM staged_logs
        UNION ALL
        SELECT NULL, bike_id, msg_offset, received_at, log FROM decoded
    )
)
