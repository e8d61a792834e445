-- The hourly facility figures under both profiles.
SELECT profile, facility_id, time_window,
       if(profile = 'initial', fsum(power_kw), avg(power_kw) * count(DISTINCT rack_id))
           AS total_power_kw,
       avg(temp_c) AS avg_temp_c,
       count(DISTINCT rack_id) AS racks_active,
       1 + fsum(cooling_kw) / nullif(fsum(power_kw), 0) AS pue
FROM reading_pairs
JOIN dim_rack USING (rack_id)
JOIN dim_facility USING (facility_id)
GROUP BY profile, facility_id, time_window
