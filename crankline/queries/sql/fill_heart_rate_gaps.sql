WITH numbered AS (
    SELECT ride_id, msg_offset, heart_rate::DOUBLE AS pulse,
        row_number() OVER (PARTITION BY ride_id ORDER BY msg_offset) AS n
    FROM staged_fields
    WHERE is_telemetry
),
measured AS (SELECT * FROM numbered WHERE pulse IS NOT NULL)
SELECT l.ride_id, l.msg_offset,
    coalesce(l.pulse, a.pulse + (b.pulse - a.pulse) * (l.n - a.n) / (b.n - a.n)) AS heart_rate,
    CASE WHEN l.pulse IS NOT NULL THEN 'measured' WHEN heart_rate IS NOT NULL THEN 'filled' ELSE 'unknown' END AS origin
FROM numbered AS l
ASOF LEFT JOIN measured AS a ON l.ride_id = a.ride_id AND l.n > a.n
ASOF LEFT JOIN measured AS b ON l.ride_id = b.ride_id AND l.n < b.n
