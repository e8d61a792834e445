-- Consecutive readings of a sensor that lie more than two hours apart.
SELECT sensor_id,
       timestamp AS gap_start,
       lead(timestamp) OVER (PARTITION BY sensor_id ORDER BY timestamp) AS gap_end,
       (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds
FROM sensor_payloads
WHERE sensor_id IS NOT NULL AND timestamp BETWEEN loaded_at - INTERVAL 30 DAYS AND loaded_at
QUALIFY gap_seconds > 7200
