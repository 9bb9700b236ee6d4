SELECT r.bike_id, r.msg_offset, r.received_at, r.heart_rate,
    s.msg_offset AS sign_in_offset, s.user_id, s.name, s.email_address, s.age,
    CASE
        WHEN s.msg_offset IS NULL THEN 'no_rider'
        WHEN r.heart_rate < 40 THEN 'low'
        WHEN r.heart_rate > 220 - s.age THEN 'high'
        ELSE 'normal'
    END AS verdict
FROM (SELECT * FROM message_fields WHERE hrt > 0) AS r
ASOF LEFT JOIN (SELECT * FROM message_fields WHERE is_sign_in) AS s
    ON r.bike_id = s.bike_id AND r.msg_offset >= s.msg_offset
