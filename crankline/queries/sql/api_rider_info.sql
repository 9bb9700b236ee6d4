SELECT user_id, name, gender, age, height_cm, weight_kg, address, email_address, totals.* EXCLUDE (user_id)
FROM riders
JOIN (
    SELECT user_id, count(*) AS number_of_rides, round(avg(avg_heart_rate_bpm))::INT AS avg_heart_rate_bpm
    FROM rides
    GROUP BY user_id
) AS totals USING (user_id)
WHERE user_id IN (SELECT user_id FROM api_requests WHERE http_method = 'GET' AND route = '/rider')
