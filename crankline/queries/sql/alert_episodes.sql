SELECT bike_id, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset, user_id, verdict AS direction,
    arg_min(received_at, msg_offset) AS started_at, count(*) AS readings,
    if(verdict = 'low', min(heart_rate), max(heart_rate)) AS extreme_heart_rate
FROM (
    SELECT *, row_number() OVER (PARTITION BY bike_id ORDER BY msg_offset)
        - row_number() OVER (PARTITION BY bike_id, verdict ORDER BY msg_offset) AS run
    FROM judged_readings
)
WHERE verdict IN ('low', 'high')
GROUP BY bike_id, sign_in_offset, user_id, verdict, run
