SELECT DISTINCT user_id, age
FROM riders
WHERE user_id IN (SELECT user_id FROM rides WHERE start_time > TIMESTAMP '2024-01-30')
ORDER BY age NULLS LAST, user_id
