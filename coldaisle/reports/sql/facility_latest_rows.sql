-- The fifty newest facility-hours of the default dates.
SELECT row_number() OVER (ORDER BY time_window DESC, facility_id, datacenter_id NULLS LAST)::INT
           AS row_rank,
       hours.*,
       datacenter_id,
       total_power_kw / nullif(racks_active, 0) AS avg_power_per_rack
FROM facility_hours_in_default_range AS hours
JOIN dim_facility USING (facility_id)
QUALIFY row_rank <= 50
