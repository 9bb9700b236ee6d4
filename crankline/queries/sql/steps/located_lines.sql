-- Each line of a message with the bike's start markers so far, and the next end marker.
SELECT *,
    min(if(is_end, msg_offset, NULL)) OVER ahead AS end_offset,
    min(if(is_end, starts_so_far, NULL)) OVER ahead AS ride_no
FROM (
    SELECT *, (sum(is_start::INT) OVER (PARTITION BY bike_id ORDER BY msg_offset))::BIGINT AS starts_so_far
    FROM message_fields
    WHERE log IS NOT NULL
)
WINDOW ahead AS (PARTITION BY bike_id ORDER BY msg_offset DESC)
