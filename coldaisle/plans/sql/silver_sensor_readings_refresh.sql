-- All sensor readings, without their status.
SELECT * EXCLUDE (status, loaded_at) FROM sensor_payloads
