-- Hourly rack temperatures, with holes of up to six hours interpolated.
WITH observed AS (
    SELECT rack_id, date_trunc('hour', timestamp) AS time_window, avg(value) AS temp_c
    FROM silver_sensor_readings
    WHERE type = 'temperature'
      AND rack_id IS NOT NULL AND timestamp IS NOT NULL AND value IS NOT NULL
    GROUP BY ALL
), neighbours AS (
    SELECT *,
           lead(temp_c) OVER series AS next_temp_c,
           date_sub('hour', time_window, lead(time_window) OVER series) AS distance
    FROM observed
    WINDOW series AS (PARTITION BY rack_id ORDER BY time_window)
), holes AS (
    SELECT *, unnest(range(1, distance)) AS step FROM neighbours WHERE distance <= 7
)
SELECT *, false AS filled FROM observed
UNION ALL
SELECT rack_id, time_window + to_hours(step), temp_c + (next_temp_c - temp_c) * step / distance, true
FROM holes
