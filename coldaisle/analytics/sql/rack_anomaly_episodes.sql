-- Unbroken runs of a rack's alerting hours.
WITH flagged AS (
    SELECT *, round(avg_temp_c, 9) > 41 AS hot, round(efficiency, 9) < 0.69 AS inefficient
    FROM gold_rack_performance
), numbered AS (
    SELECT *,
           epoch(time_window) / 3600
               - row_number() OVER (PARTITION BY facility_id, rack_id ORDER BY time_window) AS run
    FROM flagged
    WHERE hot OR inefficient
)
SELECT facility_id, rack_id,
       min(time_window) AS started_at,
       max(time_window) + INTERVAL 1 HOUR AS ended_at,
       count(*) AS alert_hours,
       count(*) FILTER (hot) AS hot_hours,
       count(*) FILTER (inefficient) AS inefficient_hours,
       max(avg_temp_c) AS max_temp_c,
       min(efficiency) AS min_efficiency
FROM numbered
GROUP BY facility_id, rack_id, run
