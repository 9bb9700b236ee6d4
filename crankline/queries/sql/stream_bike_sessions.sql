SELECT bike_id, min(received_at) AS first_at, max(received_at) AS last_at, count(*) AS messages,
    count(*) FILTER (is_start) AS rides_started, last_at < TIMESTAMP '2024-01-31' - INTERVAL 300 SECONDS AS is_silent
FROM (
    SELECT *, sum(if(follows_gap, 1, 0)) OVER (PARTITION BY bike_id ORDER BY received_at) AS session
    FROM (
        SELECT *, received_at > lag(received_at) OVER in_order + INTERVAL 300 SECONDS AS follows_gap
        FROM message_fields
        WINDOW in_order AS (PARTITION BY bike_id ORDER BY received_at)
    )
)
GROUP BY bike_id, session
