-- All power readings.
SELECT rack_id, power_kw, voltage_v, current_a, cooling_kw, timestamp
FROM typed_payloads
WHERE feed = 'power'
