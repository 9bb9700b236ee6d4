SELECT *, max(kilojoules) OVER (in_order ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_best,
    row_number() OVER in_order AS ride_number
FROM ride_efforts
WINDOW in_order AS (PARTITION BY user_id ORDER BY start_time, ride_id)
QUALIFY previous_best IS NULL OR kilojoules > previous_best
