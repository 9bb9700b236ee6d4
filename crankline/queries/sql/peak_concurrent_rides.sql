WITH spans AS (
    SELECT min(start_time) AS began, max(end_time) AS ended
    FROM rides
    GROUP BY ride_id
    HAVING ended > began AND ended <= began + INTERVAL 24 HOURS
),
instants AS (
    SELECT instant, count(*) AS riding, count(*) FILTER (began = instant) AS started
    FROM (SELECT DISTINCT began AS instant FROM spans) JOIN spans ON began <= instant AND ended > instant
    GROUP BY instant
)
SELECT date_trunc('hour', instant) AS hour_start, sum(started)::BIGINT AS rides_started, max(riding) AS peak_rides,
    first(instant ORDER BY riding DESC, instant) AS peak_at
FROM instants
GROUP BY hour_start
