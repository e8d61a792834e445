-- The rack-hours with any alert, and a flag for each kind.
SELECT facility_id, rack_id, time_window, avg_temp_c, avg_power_kw, efficiency, pue,
       (round(avg_temp_c, 9) > 41) IS TRUE AS overheated,
       (round(efficiency, 9) < 0.69) IS TRUE AS inefficient,
       (0 IN (round(avg_temp_c, 9), round(avg_power_kw, 9), round(efficiency, 9), round(pue, 9)))
           IS TRUE AS broken
FROM gold_rack_performance
WHERE overheated OR inefficient OR broken
