-- Each facility's outage intervals, with the power readings inside them.
WITH instants AS (
    SELECT facility_id, timestamp, bool_or(power_status = 'Partial Outage') AS outage
    FROM silver_facility_readings
    WHERE power_status IN ('Normal', 'Partial Outage')
      AND facility_id IS NOT NULL AND timestamp IS NOT NULL
    GROUP BY ALL
), changes AS (
    SELECT * FROM instants
    QUALIFY outage IS DISTINCT FROM lag(outage) OVER (PARTITION BY facility_id ORDER BY timestamp)
), outages AS (
    SELECT facility_id,
           timestamp AS started_at,
           lead(timestamp) OVER (PARTITION BY facility_id ORDER BY timestamp) AS ended_at
    FROM changes
    QUALIFY outage
), readings AS (
    SELECT * FROM silver_power_data JOIN facility_racks USING (rack_id)
)
SELECT outages.facility_id, started_at, ended_at,
       count(rack_id) AS power_readings,
       count(DISTINCT rack_id) AS racks,
       avg(power_kw) AS avg_power_kw,
       min(voltage_v) AS min_voltage_v
FROM outages
LEFT JOIN readings ON readings.facility_id = outages.facility_id
                  AND timestamp >= started_at
                  AND timestamp < coalesce(ended_at, 'infinity')
GROUP BY ALL
