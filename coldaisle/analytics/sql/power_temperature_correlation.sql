-- The correlation of a rack's power with its temperature in the same and the next hour.
WITH lagged AS (
    SELECT *, unnest([0, 1]) AS lag_hours FROM gold_rack_performance
), paired AS (
    SELECT lagged.facility_id, lagged.rack_id, lag_hours,
           lagged.avg_power_kw AS x, later.avg_temp_c AS y
    FROM lagged
    JOIN gold_rack_performance AS later
      ON later.facility_id IS NOT DISTINCT FROM lagged.facility_id
     AND later.rack_id = lagged.rack_id
     AND later.time_window = lagged.time_window + to_hours(lag_hours)
    WHERE x IS NOT NULL AND y IS NOT NULL
)
SELECT facility_id, rack_id, lag_hours,
       count(*) AS pairs,
       CASE WHEN least(max(x) - min(x), max(y) - min(y)) < 1e-9 THEN NULL
            WHEN abs(corr(x, y)) <= 1e-9 THEN 0
            ELSE corr(x, y) END AS correlation
FROM paired
GROUP BY facility_id, rack_id, lag_hours
HAVING pairs >= 3
