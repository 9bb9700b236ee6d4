SELECT date_trunc('hour', start_time) - to_hours(hours_back) AS window_start, gender, count(*) AS ride_count,
    sum(total_power_kilojoules) AS total_kilojoules, avg(total_power_kilojoules) AS mean_kilojoules
FROM (SELECT *, unnest(range(12)) AS hours_back FROM rides JOIN riders USING (user_id) WHERE gender IS NOT NULL)
GROUP BY window_start, gender
