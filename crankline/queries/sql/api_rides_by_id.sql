SELECT request_id, rides.*
FROM api_requests JOIN rides ON api_requests.ride_id = rides.ride_id
WHERE http_method = 'GET' AND route = '/ride'
