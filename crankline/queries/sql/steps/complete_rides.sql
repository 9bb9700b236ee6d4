SELECT unnest(user_ids) AS user_id, * EXCLUDE (user_ids)
FROM ride_figures
WHERE start_time IS NOT NULL AND total_duration IS NOT NULL AND max_heart_rate_bpm IS NOT NULL
    AND avg_resistance IS NOT NULL AND avg_rpm IS NOT NULL
