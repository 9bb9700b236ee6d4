SELECT *
FROM rides
WHERE user_id IN (SELECT user_id FROM api_requests WHERE http_method = 'GET' AND route = '/rider/rides')
