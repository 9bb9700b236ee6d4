SELECT *
FROM (VALUES
    ('Kids (< 18)', 1, 18),
    ('Young Adults (18-25)', 19, 26),
    ('Adults (25-40)', 27, 39),
    ('Middle Age (40-65)', 40, 65),
    ('Seniors (65+)', 66, 2147483647)
) AS bins(age_bin, first_age, last_age)
