-- The true counts behind approx_active_riders.
SELECT ride_date, count(*) FILTER (day = ride_date) AS ride_rows,
    count(DISTINCT user_id) FILTER (day = ride_date) AS riders_1d,
    count(DISTINCT user_id) FILTER (day > ride_date - 7) AS riders_7d, count(DISTINCT user_id) AS riders_28d
FROM (SELECT DISTINCT start_time::DATE AS ride_date FROM rides)
JOIN (SELECT start_time::DATE AS day, user_id FROM rides) ON day BETWEEN ride_date - 27 AND ride_date
GROUP BY ride_date
