WITH stored AS (
    SELECT user_id, max(name) AS name, max(address) AS address, max(email_address) AS email_address,
        max(weight_kg) AS weight_kg
    FROM riders
    WHERE user_id IS NOT NULL
    GROUP BY user_id
),
incoming AS (
    SELECT user_id, arg_max(name, turn) AS name, arg_max(address, turn) AS address,
        arg_max(email_address, turn) AS email_address, arg_max(weight_kg, turn) AS weight_kg
    FROM (
        SELECT *, row_number() OVER (ORDER BY ride_id, msg_offset) AS turn
        FROM staged_fields
        WHERE is_system AND user_id IS NOT NULL
    )
    GROUP BY user_id
),
merged AS (
    SELECT user_id, coalesce(i.name, s.name) AS name, coalesce(i.address, s.address) AS address,
        coalesce(i.email_address, s.email_address) AS email_address, coalesce(i.weight_kg, s.weight_kg) AS weight_kg
    FROM stored AS s FULL JOIN incoming AS i USING (user_id)
)
SELECT *, 'unchanged' AS action FROM (SELECT * FROM merged INTERSECT SELECT * FROM stored)
UNION ALL
SELECT *, if(user_id IN (SELECT user_id FROM stored), 'updated', 'inserted')
FROM (SELECT * FROM merged EXCEPT SELECT * FROM stored)
