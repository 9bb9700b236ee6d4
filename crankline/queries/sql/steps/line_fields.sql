-- Everything that can be read from a line.
SELECT ride_id, bike_id, msg_offset, received_at, log,
    contains(log, 'new ride') AS is_start,
    contains(log, 'beginning of main') AND NOT is_start AS is_end,
    contains(log, 'SYSTEM') AS is_system,
    contains(log, ' [SYSTEM] data') AS is_sign_in,
    contains(log, '[INFO]: Ride') AS is_ride,
    contains(log, '[INFO]: Telemetry') AS is_telemetry,
    regexp_extract(log, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{6}') AS time_text,
    CASE WHEN time_text >= '0001' THEN try_strptime(time_text, '%Y-%m-%d %H:%M:%S.%f') END AS line_time,
    try_cast(regexp_extract(log, 'duration = ([0-9]*)', 1) AS INT) AS duration_secs,
    try_cast(regexp_extract(log, 'resistance = ([0-9]*)', 1) AS INT) AS resistance,
    try_cast(regexp_extract(log, 'hrt = ([0-9]*)', 1) AS INT) AS hrt,
    nullif(hrt, 0) AS heart_rate,
    try_cast(regexp_extract(log, 'rpm = ([0-9]*)', 1) AS INT) AS rpm,
    regexp_extract(log, 'power = ([0-9]*\.[0-9]{8})', 1) AS power_text,
    try_cast(power_text AS DOUBLE) AS power,
    try_cast(replace(power_text, '.', '') AS HUGEINT) AS power_units,
    record IS NOT NULL AS has_record,
    CASE WHEN json_type(record, '$.user_id') LIKE '%BIGINT'
        THEN try_cast(record ->> '$.user_id' AS BIGINT) END AS user_id,
    CASE WHEN json_type(record, '$.name') = 'VARCHAR' THEN record ->> '$.name' END AS name,
    CASE WHEN json_type(record, '$.gender') = 'VARCHAR' THEN record ->> '$.gender' END AS gender,
    CASE WHEN json_type(record, '$.date_of_birth') LIKE '%BIGINT'
        THEN try_cast(record ->> '$.date_of_birth' AS BIGINT) END AS born_ms,
    CASE WHEN born_ms BETWEEN -62135596800000 AND 253402300799999 THEN epoch_ms(born_ms) END AS date_of_birth,
    (2024 - year(date_of_birth) - (strftime(date_of_birth, '%m-%d') > '01-31')::INT)::INT AS age,
    CASE WHEN json_type(record, '$.height_cm') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN (record ->> '$.height_cm')::DOUBLE END AS height_cm,
    CASE WHEN json_type(record, '$.weight_kg') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN (record ->> '$.weight_kg')::DOUBLE END AS weight_kg,
    CASE WHEN json_type(record, '$.address') = 'VARCHAR' THEN record ->> '$.address' END AS address,
    CASE WHEN json_type(record, '$.email_address') = 'VARCHAR'
        THEN record ->> '$.email_address' END AS email_address,
    CASE WHEN json_type(record, '$.account_create_date') LIKE '%BIGINT'
        THEN try_cast(record ->> '$.account_create_date' AS BIGINT) END AS created_ms,
    CASE WHEN created_ms BETWEEN -62135596800000 AND 253402300799999
        THEN epoch_ms(created_ms) END AS account_created,
    CASE WHEN json_type(record, '$.bike_serial') = 'VARCHAR' THEN record ->> '$.bike_serial' END AS bike_serial,
    CASE WHEN json_type(record, '$.original_source') = 'VARCHAR'
        THEN record ->> '$.original_source' END AS original_source
FROM all_lines
