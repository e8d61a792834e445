-- The hourly rack figures under both profiles.
SELECT profile, facility_id, rack_id, time_window,
       avg(temp_c) AS avg_temp_c,
       avg(humidity) AS avg_humidity,
       avg(power_kw) AS avg_power_kw,
       avg(cooling_kw) AS avg_cooling_kw,
       1 + fsum(cooling_kw) / nullif(fsum(power_kw), 0) AS pue,
       2 - pue AS efficiency
FROM reading_pairs
JOIN dim_rack USING (rack_id)
WHERE paired
GROUP BY profile, facility_id, rack_id, time_window
