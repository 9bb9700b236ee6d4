WITH arrived AS (
    SELECT round_no, message_fields.*
    FROM message_fields
    JOIN (
        VALUES (1, TIMESTAMP '2024-01-29 09:00'), (2, TIMESTAMP '2024-01-29 21:00'),
            (3, TIMESTAMP '2024-01-30 09:00'), (4, TIMESTAMP 'infinity')
    ) AS cuts (round_no, cut) ON received_at < cut
)
SELECT r.bike_id, r.msg_offset, r.round_no, s.user_id, s.name, s.email_address AS recipient, r.heart_rate,
    40 AS lower_limit, 220 - s.age AS upper_limit
FROM (SELECT * FROM arrived WHERE hrt > 0) AS r
ASOF JOIN (SELECT * FROM arrived WHERE is_sign_in) AS s
    ON r.round_no = s.round_no AND r.bike_id = s.bike_id AND r.msg_offset >= s.msg_offset
WHERE r.heart_rate < 40 OR r.heart_rate > 220 - s.age
QUALIFY r.round_no = min(r.round_no) OVER (PARTITION BY r.bike_id, r.msg_offset)
