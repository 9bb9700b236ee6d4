SELECT bike_id, max(starts_so_far) AS ride_no, min(msg_offset) AS first_offset, count(*) AS line_count,
    arg_max(user_id, msg_offset) AS user_id, max(duration_secs) AS duration_secs, max(heart_rate) AS max_heart_rate,
    coalesce(sum(power), 0) / 1000 AS kilojoules, max(received_at) AS last_heard_at
FROM (
    SELECT *
    FROM located_lines
    WHERE end_offset IS NULL
    QUALIFY bool_or(is_start) OVER (PARTITION BY bike_id ORDER BY msg_offset)
)
GROUP BY bike_id
