-- All power readings, timed by epoch milliseconds alone.
SELECT rack_id, power_kw, voltage_v, current_a, cooling_kw, epoch_time AS timestamp
FROM typed_payloads
WHERE feed = 'power'
