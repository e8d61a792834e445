-- Hours more than 0.1 below the rack's mean efficiency of the 24 hours before.
SELECT facility_id, rack_id, time_window, efficiency,
       count(*) OVER day_before AS baseline_hours,
       avg(efficiency) OVER day_before AS baseline_efficiency,
       baseline_efficiency - efficiency AS efficiency_drop
FROM gold_rack_performance
WHERE efficiency IS NOT NULL
WINDOW day_before AS (
    PARTITION BY facility_id, rack_id ORDER BY time_window
    RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND INTERVAL 1 HOUR PRECEDING
)
QUALIFY baseline_hours >= 6 AND round(efficiency_drop, 9) > 0.1
