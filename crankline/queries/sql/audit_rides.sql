SELECT ride_id, user_id, 'repeated' AS problem FROM (SELECT * FROM rides EXCEPT ALL SELECT DISTINCT * FROM rides)
UNION
SELECT ride_id, user_id, 'conflicting' FROM (SELECT DISTINCT * FROM rides) GROUP BY ALL HAVING count(*) > 1
UNION
SELECT ride_id, user_id, 'shared_ride' FROM rides QUALIFY count(DISTINCT user_id) OVER (PARTITION BY ride_id) > 1
UNION
SELECT ride_id, user_id, 'unknown_rider' FROM rides ANTI JOIN riders USING (user_id)
UNION
SELECT ride_id, user_id, 'repeated_rider' FROM rides
WHERE user_id IN (SELECT user_id FROM riders GROUP BY user_id HAVING count(*) > 1)
UNION
SELECT ride_id, user_id, 'future_start' FROM rides WHERE start_time > TIMESTAMP '2024-01-31'
UNION
SELECT ride_id, user_id, 'bad_span' FROM rides WHERE end_time NOT BETWEEN start_time AND start_time + INTERVAL 24 HOURS
UNION
SELECT ride_id, user_id, 'before_signup' FROM rides
WHERE start_time < (SELECT min(account_created) FROM riders WHERE riders.user_id = rides.user_id)
