SELECT ride_id, action, count(*) AS rows_before, count(DISTINCT msg_offset) FILTER (action <> 'pruned') AS rows_after
FROM (
    SELECT *,
        CASE
            WHEN ride_id NOT IN (SELECT ride_id FROM rides) THEN 'kept_unloaded'
            WHEN ride_id IN (SELECT max(ride_id) FROM staged_logs GROUP BY bike_id) THEN 'kept_latest'
            ELSE 'pruned'
        END AS action
    FROM staged_logs
)
GROUP BY ride_id, action
