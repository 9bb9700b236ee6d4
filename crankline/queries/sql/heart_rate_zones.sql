SELECT ride_id, least(greatest(heart_rate::BIGINT * 10 // (220 - age) - 4, 0), 5)::INT AS zone_no,
    count(*) AS readings, sum(lasts) AS zone_secs
FROM timed_telemetry JOIN ride_ages USING (ride_id)
WHERE heart_rate > 0 AND age BETWEEN 1 AND 120
GROUP BY ride_id, zone_no
