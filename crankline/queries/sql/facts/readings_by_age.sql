-- The readings that approx_heart_rate_percentiles describes.
SELECT ride_ages.age, hrt FROM staged_fields JOIN ride_ages USING (ride_id) WHERE is_telemetry AND hrt > 0
