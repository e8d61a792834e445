-- Each facility over the default dates, counted once per listing.
SELECT *, total_power_kw / nullif(avg_racks_active, 0) AS avg_power_per_rack
FROM (
    SELECT facility_id,
           coalesce(sum(total_power_kw), 0) AS total_power_kw,
           avg(avg_temp_c) AS avg_temp_c,
           avg(racks_active) AS avg_racks_active,
           avg(pue) AS avg_pue
    FROM facility_hours_in_default_range
    JOIN dim_facility USING (facility_id)
    GROUP BY facility_id
)
