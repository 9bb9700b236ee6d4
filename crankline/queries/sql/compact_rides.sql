SELECT * EXCLUDE (parts), count(*) OVER pair AS source_rows, start_time::DATE AS ride_date,
    CASE WHEN try_cast(parts.h AS INT) < 24 AND try_cast(parts.m AS INT) < 60 AND try_cast(parts.s AS INT) < 60
        THEN coalesce(try_cast(parts.d AS BIGINT), 0) * 86400 + parts.h::INT * 3600 + parts.m::INT * 60 + parts.s::INT
    END AS duration_secs
FROM (
    SELECT *, regexp_extract(
        total_duration, '^(?:([0-9]{1,9}) days?, )?([0-9]{1,2}):([0-9]{2}):([0-9]{2})$', ['d', 'h', 'm', 's']
    ) AS parts
    FROM rides
)
WINDOW pair AS (PARTITION BY ride_id, user_id)
QUALIFY row_number() OVER (
    pair ORDER BY (end_time, start_time, total_duration, max_heart_rate_bpm, min_heart_rate_bpm,
        avg_heart_rate_bpm, avg_resistance, avg_rpm, total_power_kilojoules) DESC
) = 1
