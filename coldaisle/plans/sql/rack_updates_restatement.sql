-- The facility summary under the rack dimension as edited.
WITH winners AS (
    SELECT rack_id, facility_id
    FROM rack_updates
    WHERE rack_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY rack_id ORDER BY changed_at DESC, update_id DESC) = 1
), edited AS (
    SELECT rack_id, facility_id FROM dim_rack ANTI JOIN winners USING (rack_id)
    UNION ALL
    SELECT rack_id, facility_id FROM winners
)
SELECT facility_id, time_window,
       fsum(power_kw) AS total_power_kw,
       avg(temp_c) AS avg_temp_c,
       count(DISTINCT rack_id) AS racks_active,
       1 + fsum(cooling_kw) / nullif(fsum(power_kw), 0) AS pue
FROM reading_pairs
JOIN edited USING (rack_id)
JOIN dim_facility USING (facility_id)
WHERE profile = 'initial'
GROUP BY facility_id, time_window
