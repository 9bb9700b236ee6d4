SELECT ride_id, count(*) OVER (PARTITION BY ride_id) AS requests, request_id AS first_request_id,
    requested_at AS first_requested_at, (SELECT count(*) FROM rides WHERE ride_id = d.ride_id) AS rows_removed
FROM delete_requests AS d
QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY requested_at, request_id) = 1
