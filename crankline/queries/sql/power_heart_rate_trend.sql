SELECT ride_date, count(*) AS riders,
    CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope,
    CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS intercept,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(y, x) END AS correlation
FROM (
    SELECT start_time::DATE AS ride_date, sum(round(total_power_kilojoules * 100)) / (100 * count(*)) AS x,
        avg(avg_heart_rate_bpm) AS y
    FROM rides
    GROUP BY ride_date, user_id
)
GROUP BY ride_date
