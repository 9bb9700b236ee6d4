SELECT *,
    CASE
        WHEN date_text IS NULL THEN requested_at::DATE
        WHEN regexp_full_match(date_text, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') AND date_text NOT LIKE '%0000'
            THEN try_strptime(date_text, '%d-%m-%Y')::DATE
    END AS ride_date
FROM api_requests
