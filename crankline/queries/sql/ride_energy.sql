SELECT ride_id, coalesce(secs, 0) AS covered_secs, coalesce(joules, 0) / 1000 AS energy_kilojoules,
    coalesce(watts, 0) / 1000 AS summed_kilojoules
FROM (SELECT ride_id, sum(power) AS watts FROM staged_fields GROUP BY ride_id)
LEFT JOIN (
    SELECT ride_id, sum(lasts) AS secs, sum(power * lasts) AS joules
    FROM timed_telemetry
    WHERE power IS NOT NULL
    GROUP BY ride_id
) USING (ride_id)
