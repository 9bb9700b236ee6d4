-- The observations that bike_power_calibration fits.
SELECT min(bike_id) AS bike_id, arg_min(user_id, msg_offset) AS user_id, ln(avg(power) FILTER (power > 0)) AS y
FROM staged_fields
GROUP BY ride_id
