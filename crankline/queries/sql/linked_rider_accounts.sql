WITH RECURSIVE contacts AS (
    SELECT user_id,
        nullif(translate(trim(COLUMNS('address'), ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '')
    FROM riders
    WHERE user_id IS NOT NULL
),
links AS (
    SELECT a.user_id AS one, b.user_id AS other FROM contacts AS a JOIN contacts AS b USING (address)
    UNION
    SELECT a.user_id, b.user_id FROM contacts AS a JOIN contacts AS b USING (email_address)
),
reachable AS (
    SELECT user_id, user_id AS reached FROM contacts
    UNION
    SELECT user_id, other FROM reachable JOIN links ON one = reached
)
SELECT user_id, min(reached) AS group_id, count(DISTINCT reached) AS group_size FROM reachable GROUP BY user_id
