SELECT user_id,
    count(*) FILTER (kept_in = 'riders') AS rider_rows,
    count(*) FILTER (kept_in = 'rides') AS ride_rows,
    count(*) FILTER (kept_in = 'staging') AS staged_rows,
    count(*) FILTER (kept_in = 'archive') AS message_rows
FROM (
    SELECT DISTINCT user_id FROM api_requests WHERE http_method = 'DELETE' AND route = '/rider' AND user_id IS NOT NULL
)
LEFT JOIN (
    SELECT user_id, 'riders' AS kept_in FROM riders
    UNION ALL SELECT user_id, 'rides' FROM rides
    UNION ALL SELECT user_id, 'staging' FROM staged_logs JOIN staged_fields USING (ride_id, msg_offset)
    UNION ALL SELECT user_id, 'archive' FROM bike_messages JOIN message_fields USING (bike_id, msg_offset)
) USING (user_id)
GROUP BY user_id
