-- Fault rates in 90-day bands of time since calibration.
WITH aged AS (
    SELECT sensor_id, status,
           timestamp::DATE - (
               SELECT max(calibration_date)
               FROM dim_sensor AS listed
               WHERE listed.sensor_id = reading.sensor_id
                 AND calibration_date <= reading.timestamp::DATE
           ) AS age
    FROM sensor_payloads AS reading
    WHERE sensor_id IS NOT NULL AND timestamp IS NOT NULL
)
SELECT (age // 90 * 90)::INT AS age_from_days,
       count(*) AS readings,
       count(DISTINCT sensor_id) AS sensors,
       count(*) FILTER (status = 'WARNING') AS warnings,
       count(*) FILTER (status = 'FAULT') AS faults,
       count(*) FILTER (status = 'Offline') AS offline,
       (warnings + faults + offline) / readings AS fault_rate
FROM aged
GROUP BY age_from_days
