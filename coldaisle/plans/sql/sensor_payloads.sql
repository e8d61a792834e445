-- Typed sensor rows of any status, with their arrival time.
SELECT sensor_id, rack_id, type, status, unit, value, timestamp, loaded_at
FROM typed_payloads
WHERE feed = 'sensor'
