SELECT bike_id, msg_offset, received_at AS closed_at, ride_no,
    count(*) OVER (PARTITION BY bike_id, end_offset) - 1 AS number_of_rows
FROM located_lines
WHERE starts_so_far > 0
QUALIFY is_end
