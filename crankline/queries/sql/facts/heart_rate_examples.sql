-- The examples of learn_heart_rate_limits and predict_alert_risk.
SELECT ride_id, user_id, age, weight_kg, max(avg_resistance) AS resistance, max(avg_rpm) AS rpm,
    max(max_heart_rate_bpm) AS peak, min(start_time) < TIMESTAMP '2024-01-17' AS trains
FROM rides
JOIN (SELECT user_id, max(age) AS age, max(weight_kg) AS weight_kg FROM riders GROUP BY user_id) USING (user_id)
WHERE age BETWEEN 1 AND 120 AND weight_kg BETWEEN 20 AND 300
GROUP BY ride_id, user_id, age, weight_kg
