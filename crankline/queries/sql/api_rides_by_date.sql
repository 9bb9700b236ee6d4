SELECT start_time::DATE AS ride_date, *
FROM rides
WHERE start_time::DATE IN (SELECT ride_date FROM dated_requests WHERE http_method = 'GET' AND route = '/daily')
ORDER BY ride_date, ride_id
