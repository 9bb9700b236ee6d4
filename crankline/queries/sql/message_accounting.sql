SELECT bike_id, sum(deliveries)::BIGINT AS deliveries, sum(deliveries - 1)::BIGINT AS redelivered,
    count(*) FILTER (status <> 'ok') AS no_line,
    count(*) FILTER (starts_so_far = 0) AS before_first_start,
    count(*) FILTER (starts_so_far > 0 AND is_end) AS end_markers,
    count(*) FILTER (starts_so_far > 0 AND end_offset > msg_offset) AS staged,
    count(*) FILTER (starts_so_far > 0 AND end_offset IS NULL) AS waiting
FROM decoded LEFT JOIN located_lines USING (bike_id, msg_offset)
GROUP BY bike_id
