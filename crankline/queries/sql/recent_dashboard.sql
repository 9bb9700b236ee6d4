WITH pairs AS (
    SELECT gender, age, round(total_power_kilojoules * 100) AS hundredths
    FROM rides JOIN riders USING (user_id)
    WHERE start_time > TIMESTAMP '2024-01-28'
)
SELECT 'gender' AS section, gender AS label, count(*)::DOUBLE AS amount
FROM pairs WHERE gender IS NOT NULL GROUP BY gender
UNION ALL
SELECT 'age', age_bin, count(age) FROM age_bins LEFT JOIN pairs ON age BETWEEN first_age AND last_age GROUP BY age_bin
UNION ALL
SELECT 'power', 'total', coalesce(sum(hundredths), 0) / 100 FROM pairs
UNION ALL
SELECT 'power', 'average', round_even(sum(hundredths) / count(*), 0) / 100 FROM pairs
