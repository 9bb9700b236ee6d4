SELECT grouping(ride_month, gender, age_bin)::INT AS rolled_up, ride_month, gender, age_bin,
    count(*) AS ride_rows, count(DISTINCT user_id) AS riders,
    sum(total_power_kilojoules) AS total_kilojoules, avg(avg_heart_rate_bpm) AS mean_heart_rate
FROM (SELECT *, strftime(start_time, '%Y-%m') AS ride_month FROM rides)
LEFT JOIN (SELECT user_id, max(gender) AS gender, max(age) AS age FROM riders GROUP BY user_id) USING (user_id)
LEFT JOIN age_bins ON age BETWEEN first_age AND last_age
GROUP BY CUBE (ride_month, gender, age_bin)
HAVING count(*) > 0
