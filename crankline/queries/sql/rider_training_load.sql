WITH days AS (
    SELECT user_id, start_time::DATE AS ride_date, sum(kilojoules) AS kilojoules FROM ride_efforts GROUP BY ALL
)
SELECT d.user_id, d.ride_date, min(d.kilojoules) AS kilojoules,
    sum(p.kilojoules / 7 * pow(1 - 1 / 7, d.ride_date - p.ride_date)) AS acute_load,
    sum(p.kilojoules / 42 * pow(1 - 1 / 42, d.ride_date - p.ride_date)) AS chronic_load
FROM days AS d JOIN days AS p ON p.user_id = d.user_id AND p.ride_date <= d.ride_date
GROUP BY d.user_id, d.ride_date
