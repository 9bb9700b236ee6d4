SELECT bike_id, lag(msg_offset) OVER in_order + 1 AS first_missing, msg_offset - 1 AS last_missing,
    msg_offset - first_missing AS missing_count, lag(received_at) OVER in_order AS before_at, received_at AS after_at
FROM (SELECT DISTINCT bike_id, msg_offset, received_at FROM bike_messages)
WINDOW in_order AS (PARTITION BY bike_id ORDER BY msg_offset)
QUALIFY missing_count > 0
