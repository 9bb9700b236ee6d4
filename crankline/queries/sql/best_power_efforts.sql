WITH readings AS (
    SELECT ride_id, epoch_us(line_time) AS t, power, t - min(t) OVER (PARTITION BY ride_id) AS elapsed
    FROM staged_fields
    WHERE is_telemetry AND line_time IS NOT NULL AND power IS NOT NULL
),
ends AS (SELECT DISTINCT ride_id, t, elapsed, unnest([10, 60, 300]) AS window_secs FROM readings)
SELECT ride_id, window_secs, max(mean_power) AS best_mean_power
FROM (
    SELECT e.ride_id, e.window_secs, avg(r.power) AS mean_power
    FROM ends AS e
    JOIN readings AS r ON r.ride_id = e.ride_id AND r.t > e.t - e.window_secs * 1000000 AND r.t <= e.t
    WHERE e.elapsed >= e.window_secs * 1000000
    GROUP BY e.ride_id, e.window_secs, e.t
)
GROUP BY ride_id, window_secs
