-- Healthy sensor readings, once under each facility that lists their rack.
SELECT rack_id, sensor_id, type, status, unit, value, timestamp, facility_id
FROM silver_sensor_readings
JOIN (SELECT DISTINCT rack_id, facility_id FROM dim_rack) USING (rack_id)
