-- The rack-hours that are too hot or inefficient.
SELECT facility_id, rack_id, time_window, avg_temp_c, efficiency, pue
FROM rack_hours_in_default_range
WHERE profile = 'initial' AND anomalous
