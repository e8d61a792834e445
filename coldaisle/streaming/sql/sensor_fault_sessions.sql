-- Each sensor's faulty readings, split wherever more than an hour passes.
WITH faulty AS (
    SELECT sensor_id, status, timestamp,
           timestamp > lag(timestamp) OVER (PARTITION BY sensor_id ORDER BY timestamp)
               + INTERVAL 60 MINUTES AS after_pause
    FROM sensor_payloads
    WHERE status IN ('WARNING', 'FAULT', 'Offline')
      AND sensor_id IS NOT NULL AND timestamp IS NOT NULL
), numbered AS (
    SELECT *,
           count(*) FILTER (after_pause) OVER (PARTITION BY sensor_id ORDER BY timestamp) AS session
    FROM faulty
)
SELECT sensor_id,
       min(timestamp) AS started_at,
       max(timestamp) AS ended_at,
       count(*) FILTER (status = 'WARNING') AS warnings,
       count(*) FILTER (status = 'FAULT') AS faults,
       count(*) FILTER (status = 'Offline') AS offline
FROM numbered
GROUP BY sensor_id, session
