-- Under each profile, every power reading beside every sensor reading of its rack and hour.
-- A power reading without any appears once, with paired null.
WITH climate AS (
    SELECT unnest(if(status = 'Normal', ['initial', 'refresh'], ['refresh'])) AS profile,
           rack_id,
           date_trunc('hour', timestamp) AS time_window,
           if(type = 'temperature', value, NULL) AS temp_c,
           if(type = 'humidity', value, NULL) AS humidity,
           true AS paired
    FROM sensor_payloads
), draw AS (
    SELECT unnest(['initial', 'refresh']) AS profile,
           rack_id,
           date_trunc('hour', timestamp) AS time_window,
           power_kw,
           cooling_kw
    FROM silver_power_data
)
SELECT * FROM draw LEFT JOIN climate USING (profile, rack_id, time_window)
