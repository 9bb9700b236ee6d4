WITH recent AS (SELECT user_id FROM rides WHERE start_time > TIMESTAMP '2024-01-30')
SELECT printf(
    'Summary: %d rides completed by %d riders today', (SELECT count(*) FROM recent), count(DISTINCT (user_id, name))
) AS sentence
FROM riders SEMI JOIN recent USING (user_id)
