-- Runs of at least six points with the same value.
WITH series AS (
    SELECT sensor_id, type, timestamp, max(value) AS value
    FROM silver_sensor_readings
    WHERE sensor_id IS NOT NULL AND type IS NOT NULL AND timestamp IS NOT NULL AND value IS NOT NULL
    GROUP BY sensor_id, type, timestamp
), numbered AS (
    SELECT *,
           row_number() OVER (PARTITION BY sensor_id, type ORDER BY timestamp)
               - row_number() OVER (PARTITION BY sensor_id, type, value ORDER BY timestamp) AS run
    FROM series
)
SELECT sensor_id, type,
       min(timestamp) AS started_at, max(timestamp) AS ended_at, value, count(*) AS points
FROM numbered
GROUP BY sensor_id, type, value, run
HAVING points >= 6
