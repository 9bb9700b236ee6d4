WITH asked AS (
    SELECT ride_id AS asked_ride, user_id AS asked_rider, start_time::DATE AS asked_date
    FROM rides
    WHERE user_id IN (SELECT user_id FROM riders)
    ORDER BY ride_id DESC, user_id DESC, start_time DESC
    LIMIT 1
), then_stored AS (
    SELECT false AS after_delete, * FROM rides, asked
    UNION ALL
    SELECT true, * FROM rides, asked WHERE ride_id <> asked_ride
)
SELECT * EXCLUDE (asked_ride, asked_rider, asked_date)
FROM (
    SELECT after_delete, 'ride' AS lookup, * EXCLUDE (after_delete) FROM then_stored WHERE ride_id = asked_ride
    UNION ALL
    SELECT after_delete, 'rider_rides', * EXCLUDE (after_delete) FROM then_stored WHERE user_id = asked_rider
    UNION ALL
    SELECT after_delete, 'daily', * EXCLUDE (after_delete) FROM then_stored WHERE start_time::DATE = asked_date
)
UNION ALL BY NAME
SELECT 'rider' AS lookup, name, gender, age, height_cm, weight_kg, address, email_address, totals.*
FROM riders
JOIN (
    SELECT after_delete, user_id, count(*) AS number_of_rides, round(avg(avg_heart_rate_bpm))::INT AS avg_heart_rate_bpm
    FROM then_stored
    WHERE user_id = asked_rider
    GROUP BY after_delete, user_id
) AS totals USING (user_id)
