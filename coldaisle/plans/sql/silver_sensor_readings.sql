-- The healthy sensor readings.
SELECT * EXCLUDE (loaded_at) FROM sensor_payloads WHERE status = 'Normal'
