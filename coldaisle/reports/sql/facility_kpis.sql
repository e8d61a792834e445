-- The means of all facility-hours.
SELECT avg(total_power_kw) AS avg_power_kw,
       avg(avg_temp_c) AS avg_temp_c,
       avg(pue) AS avg_pue,
       avg(racks_active) AS avg_racks_active
FROM gold_facility_summary
