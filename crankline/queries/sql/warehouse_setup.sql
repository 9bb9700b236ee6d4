SELECT 'staging' AS layer, 'logs' AS table_name, count(*) AS row_count, count(*) = 0 AS is_empty,
    max(ride_id) AS max_id
FROM staged_logs
UNION ALL
SELECT 'production', 'rides', count(*), count(*) = 0, max(ride_id) FROM rides
UNION ALL
SELECT 'production', 'users', count(*), count(*) = 0, max(user_id) FROM riders
