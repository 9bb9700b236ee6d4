SELECT week_start, age_bin,
    (row_number() OVER (PARTITION BY week_start, age_bin ORDER BY hundredths DESC, user_id))::INT AS place,
    user_id, ride_count, hundredths / 100 AS kilojoules
FROM (
    SELECT date_trunc('week', start_time)::DATE AS week_start, user_id, count(*) AS ride_count,
        sum(round(kilojoules * 100)) AS hundredths
    FROM ride_efforts
    GROUP BY week_start, user_id
)
JOIN (SELECT user_id, max(age) AS age FROM riders GROUP BY user_id) USING (user_id)
JOIN age_bins ON age BETWEEN first_age AND last_age
QUALIFY place <= 10
