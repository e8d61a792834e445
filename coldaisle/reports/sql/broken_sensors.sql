-- The rack-hours with a zero figure when faulty readings count.
SELECT facility_id, rack_id, time_window, avg_temp_c, avg_power_kw, efficiency, pue
FROM rack_hours_in_default_range
WHERE profile = 'refresh' AND reads_zero
