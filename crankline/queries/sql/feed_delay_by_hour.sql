SELECT hour_start, count(*) AS readings, count(*) FILTER (delay > 15000) AS over_target,
    count(*) FILTER (delay < 0) AS clock_ahead,
    list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_delay_ms,
    list(delay ORDER BY delay)[(99 * count(*) + 99) // 100] AS p99_delay_ms, max(delay) AS max_delay_ms
FROM (
    SELECT date_trunc('hour', received_at) AS hour_start,
        floor((epoch_us(received_at) - epoch_us(line_time))::DECIMAL(38, 0) * 0.001)::BIGINT AS delay
    FROM message_fields
    WHERE is_telemetry AND line_time IS NOT NULL
)
GROUP BY hour_start
