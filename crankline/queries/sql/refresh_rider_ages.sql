SELECT user_id, date_of_birth, current_age, bool_or(age IS DISTINCT FROM current_age) AS is_stale, age_bin,
    40 AS lower_limit, 220 - current_age AS upper_limit
FROM (
    SELECT *, (2024 - year(date_of_birth) - (strftime(date_of_birth, '%m-%d') > '01-31')::INT)::INT AS current_age
    FROM riders
    WHERE user_id IS NOT NULL
)
LEFT JOIN age_bins ON current_age BETWEEN first_age AND last_age
GROUP BY user_id, date_of_birth, current_age, age_bin
