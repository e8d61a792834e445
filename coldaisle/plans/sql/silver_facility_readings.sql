-- All weather and mains supply readings.
SELECT facility_id, external_temp_c, external_humidity, weather_condition, power_status, timestamp
FROM typed_payloads
WHERE feed = 'facility'
