SELECT original_source, count(*) AS accounts, count(wait) AS activated,
    count(*) FILTER (wait <= 168 * 3600e6) AS activated_in_week, median(wait) / 3600e6 AS median_wait_hours
FROM (
    SELECT original_source, (
        SELECT epoch_us(min(start_time)) FROM rides WHERE user_id = a.user_id AND start_time >= a.account_created
    ) - epoch_us(account_created) AS wait
    FROM riders AS a
    WHERE user_id IS NOT NULL AND account_created IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY account_created, original_source NULLS LAST) = 1
)
GROUP BY original_source
