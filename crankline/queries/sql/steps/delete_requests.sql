SELECT * FROM api_requests WHERE http_method = 'DELETE' AND route = '/ride' AND ride_id IS NOT NULL
