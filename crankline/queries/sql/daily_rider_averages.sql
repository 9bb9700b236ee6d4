SELECT user_id, round(avg(avg_heart_rate_bpm))::INT AS average_heart_rate_bpm,
    round_even(sum(round(total_power_kilojoules * 100)) / (100 * count(*)), 0) AS average_power_kj
FROM rides SEMI JOIN riders USING (user_id)
WHERE start_time > TIMESTAMP '2024-01-30'
GROUP BY user_id
