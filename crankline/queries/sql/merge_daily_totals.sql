SELECT start_time::DATE AS ride_date, count(*) FILTER (is_stored) AS rows_before,
    count(*) FILTER (NOT is_stored) AS rows_added, count(*) FILTER (is_removed) AS rows_removed,
    count(*) FILTER (NOT is_removed) AS rows_after,
    coalesce(sum(round(total_power_kilojoules * 100)) FILTER (NOT is_removed), 0) / 100 AS kilojoules_after
FROM (
    SELECT *, ride_id IN (SELECT ride_id FROM delete_requests) AS is_removed
    FROM (SELECT *, true AS is_stored FROM rides UNION ALL SELECT *, false FROM unloaded_rides)
)
GROUP BY ride_date
