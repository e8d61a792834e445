-- Every rack's series over six whole days.
SELECT facility_id, rack_id, time_window, avg_temp_c, efficiency
FROM gold_rack_performance
WHERE time_window >= '2025-04-01' AND time_window < '2025-04-07'
