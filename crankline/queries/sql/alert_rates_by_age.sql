SELECT age_bin, count(verdict) AS readings, count(*) FILTER (verdict = 'low') AS low_alerts,
    count(*) FILTER (verdict = 'high') AS high_alerts,
    count(DISTINCT user_id) FILTER (verdict <> 'normal') AS alerted_riders,
    avg((verdict <> 'normal')::INT) AS alert_rate
FROM age_bins LEFT JOIN judged_readings ON age BETWEEN first_age AND last_age
GROUP BY age_bin
