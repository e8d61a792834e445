-- Reported identities that no listing equals, and listed sensors that never report.
WITH reported AS (
    SELECT sensor_id, rack_id, type, count(*) AS readings, max(timestamp) AS last_time
    FROM sensor_payloads
    WHERE sensor_id IS NOT NULL AND rack_id IS NOT NULL AND type IS NOT NULL
    GROUP BY ALL
)
SELECT sensor_id, rack_id, type,
       CASE WHEN EXISTS (
                SELECT 1 FROM dim_sensor AS listed
                WHERE listed.sensor_id = reported.sensor_id AND listed.rack_id = reported.rack_id
            ) THEN 'other_type'
            WHEN sensor_id IN (SELECT sensor_id FROM dim_sensor) THEN 'other_rack'
            ELSE 'unlisted' END AS problem,
       readings, last_time
FROM reported
ANTI JOIN dim_sensor USING (sensor_id, rack_id, type)
UNION ALL
SELECT DISTINCT sensor_id, NULL, NULL, 'silent', 0, NULL
FROM dim_sensor
ANTI JOIN sensor_payloads USING (sensor_id)
WHERE sensor_id IS NOT NULL
