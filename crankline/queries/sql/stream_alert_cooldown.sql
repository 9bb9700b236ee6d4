WITH RECURSIVE candidates AS (
    SELECT *, row_number() OVER (PARTITION BY bike_id, sign_in_offset ORDER BY msg_offset) AS n
    FROM judged_readings
    WHERE verdict IN ('low', 'high')
),
sent AS (
    SELECT *, 0::BIGINT AS suppressed_before FROM candidates WHERE n = 1
    UNION ALL
    SELECT c.*, c.n - s.n - 1
    FROM sent AS s JOIN candidates AS c ON c.bike_id = s.bike_id AND c.sign_in_offset = s.sign_in_offset
    WHERE c.n > s.n AND c.received_at >= s.received_at + INTERVAL 60 SECONDS
    QUALIFY row_number() OVER (PARTITION BY c.bike_id, c.sign_in_offset ORDER BY c.n) = 1
)
SELECT bike_id, msg_offset, received_at, user_id, heart_rate, suppressed_before FROM sent
