-- One row per distinct message, with its line if it has one.
SELECT bike_id, msg_offset, received_at, deliveries,
    CASE
        WHEN payload IS NULL OR octet_length(payload) = 0 THEN 'empty'
        WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
        WHEN json_type(document, '$.log') IS DISTINCT FROM 'VARCHAR' THEN 'no_log'
        ELSE 'ok'
    END AS status,
    CASE WHEN status = 'ok' THEN json_extract_string(document, '$.log') END AS log
FROM (
    SELECT bike_id, msg_offset, received_at, payload, count(*) AS deliveries,
        CASE WHEN json_valid(try(decode(payload))) THEN try(decode(payload)) END AS document
    FROM bike_messages
    GROUP BY bike_id, msg_offset, received_at, payload
)
