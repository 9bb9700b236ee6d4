SELECT bike_id, count(*) AS line_count,
    count(*) FILTER (starts) AS ride_starts, count(*) FILTER (ends) AS ride_ends,
    count(*) FILTER (is_sign_in) AS sign_ins, count(*) FILTER (is_ride) AS ride_lines,
    count(*) FILTER (is_telemetry) AS telemetry_lines,
    count(*) FILTER (NOT (starts OR ends OR is_sign_in OR is_ride OR is_telemetry)) AS other_lines
FROM (
    SELECT *, contains(log, '--------- beginning of a new ride') AS starts,
        contains(log, '--------- beginning of main') AS ends
    FROM message_fields
    WHERE log IS NOT NULL
)
GROUP BY bike_id
