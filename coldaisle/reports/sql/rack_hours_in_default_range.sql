-- Each profile's rack table up to 00:00 of its own latest date, with its alerts.
SELECT *,
       round(avg_temp_c, 9) > 41 OR round(efficiency, 9) < 0.69 AS anomalous,
       0 IN (round(avg_temp_c, 9), round(avg_power_kw, 9), round(efficiency, 9), round(pue, 9))
           AS reads_zero
FROM rack_hours_by_profile
QUALIFY time_window <= date_trunc('day', max(time_window) OVER (PARTITION BY profile))
