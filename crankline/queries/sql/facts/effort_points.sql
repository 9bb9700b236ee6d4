-- The points that unusual_rides measures.
SELECT ride_id, max(max_heart_rate_bpm), max(min_heart_rate_bpm), max(avg_heart_rate_bpm), max(avg_resistance),
    max(avg_rpm)
FROM rides
GROUP BY ride_id
