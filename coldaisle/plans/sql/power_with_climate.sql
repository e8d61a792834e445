-- Each power reading's pairs with the healthy sensor readings of its rack and hour.
WITH readings AS MATERIALIZED (
    SELECT *, date_trunc('hour', timestamp) AS time_window, row_number() OVER () AS reading
    FROM silver_power_data
), climate AS (
    SELECT rack_id, type, value, status, date_trunc('hour', timestamp) AS time_window
    FROM silver_sensor_readings
)
SELECT rack_id, power_kw, cooling_kw, timestamp, time_window,
       count(*) AS pairs,
       avg(value) FILTER (type = 'temperature') AS avg_temp_c,
       avg(value) FILTER (type = 'humidity') AS avg_humidity,
       count(status) > 0 AS matched
FROM readings
LEFT JOIN climate USING (rack_id, time_window)
GROUP BY reading, rack_id, power_kw, cooling_kw, timestamp, time_window
