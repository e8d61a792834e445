-- Each feed's readings per rack-hour, and the pairs that they make.
SELECT rack_id,
       date_trunc('hour', timestamp) AS time_window,
       count(*) FILTER (feed = 'sensor') AS sensor_rows,
       count(*) FILTER (feed = 'power') AS power_rows,
       sensor_rows * power_rows AS inner_pairs,
       if(sensor_rows = 0, power_rows, inner_pairs) AS left_pairs,
       CASE WHEN inner_pairs > 0 THEN 'both'
            WHEN sensor_rows > 0 THEN 'sensor_only'
            ELSE 'power_only' END AS coverage
FROM typed_payloads
WHERE (feed = 'power' OR (feed = 'sensor' AND status = 'Normal'))
  AND rack_id IS NOT NULL AND timestamp IS NOT NULL
GROUP BY rack_id, time_window
