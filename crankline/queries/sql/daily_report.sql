WITH recent AS (SELECT user_id FROM rides WHERE start_time > TIMESTAMP '2024-01-30'),
active AS (SELECT * FROM riders SEMI JOIN recent USING (user_id))
SELECT 'summary' AS section, 'rides' AS label, count(*) AS total, NULL::INT AS age_rank FROM recent
UNION ALL
SELECT 'summary', 'riders', count(DISTINCT (user_id, name)), NULL FROM active
UNION ALL
SELECT 'gender', gender, count(DISTINCT (user_id, name, age)), NULL FROM active GROUP BY gender
UNION ALL
SELECT 'age', age_bin, count(user_id), (row_number() OVER (ORDER BY count(user_id) DESC, first_age))::INT
FROM age_bins LEFT JOIN (SELECT DISTINCT user_id, age FROM active) ON age BETWEEN first_age AND last_age
GROUP BY age_bin, first_age
