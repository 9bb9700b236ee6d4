-- The series that forecast_hourly_rides continues.
SELECT date_trunc('hour', began) AS hour_start, count(*) AS starts
FROM (SELECT min(start_time) AS began FROM rides GROUP BY ride_id)
GROUP BY hour_start
