-- The newest reading of each sensor and type that is not stamped ahead of its arrival.
SELECT sensor_id, type, timestamp, rack_id, status, value,
       max(timestamp) FILTER (status = 'Normal') OVER series AS last_normal_time,
       count(*) OVER series AS readings
FROM sensor_payloads
WHERE sensor_id IS NOT NULL AND type IS NOT NULL AND timestamp <= loaded_at
WINDOW series AS (PARTITION BY sensor_id, type)
QUALIFY 1 = row_number() OVER (
    PARTITION BY sensor_id, type
    ORDER BY timestamp DESC, loaded_at DESC, value DESC NULLS LAST, status DESC NULLS LAST,
             rack_id DESC NULLS LAST
)
