SELECT ride_id,
    concat_ws(',', if(user_ids IS NULL, 'rider', NULL), if(start_time IS NULL, 'time', NULL),
        if(total_duration IS NULL, 'duration', NULL), if(max_heart_rate_bpm IS NULL, 'heart_rate', NULL),
        if(avg_resistance IS NULL, 'resistance', NULL), if(avg_rpm IS NULL, 'rpm', NULL)) AS missing,
    line_count
FROM ride_figures
WHERE ride_id IS NOT NULL AND missing <> ''
