WITH turns AS (
    SELECT *, row_number() OVER (ORDER BY requested_at, request_id) AS turn, [http_method, route] AS endpoint
    FROM dated_requests
),
lifetimes AS (
    SELECT rides.*, coalesce(deleted_at, 9223372036854775807) AS last_turn
    FROM rides
    LEFT JOIN (
        SELECT ride_id, min(turn) AS deleted_at FROM turns WHERE endpoint = ['DELETE', '/ride'] GROUP BY ride_id
    ) USING (ride_id)
)
SELECT request_id,
    CASE
        WHEN endpoint = ['GET', '/'] THEN 'ok'
        WHEN endpoint IN (['GET', '/ride'], ['DELETE', '/ride']) THEN if(ride_id IS NULL, 'bad_request', 'ok')
        WHEN endpoint IN (['GET', '/rider'], ['GET', '/rider/rides']) THEN if(user_id IS NULL, 'bad_request', 'ok')
        WHEN endpoint = ['GET', '/daily'] THEN if(ride_date IS NULL, 'bad_request', 'ok')
        ELSE 'unsupported'
    END AS status,
    CASE
        WHEN status <> 'ok' THEN NULL
        WHEN route = '/ride' THEN of_ride
        WHEN route = '/rider/rides' THEN of_rider
        WHEN route = '/rider' AND of_rider > 0 THEN profiles
        WHEN route = '/daily' THEN of_date
        ELSE 0
    END AS row_count
FROM (
    SELECT *,
        (SELECT count(*) FROM lifetimes AS r WHERE r.ride_id = t.ride_id AND last_turn >= turn) AS of_ride,
        (SELECT count(*) FROM lifetimes AS r WHERE r.user_id = t.user_id AND last_turn >= turn) AS of_rider,
        (SELECT count(*) FROM lifetimes WHERE start_time::DATE = t.ride_date AND last_turn >= turn) AS of_date,
        (SELECT count(*) FROM riders WHERE riders.user_id = t.user_id) AS profiles
    FROM turns AS t
)
