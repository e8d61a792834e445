-- Each power reading once for every listing of its rack and of that rack's facility.
SELECT datacenter_id, facility_id, rack_id, timestamp, power_kw, cooling_kw
FROM silver_power_data
JOIN dim_rack USING (rack_id)
JOIN dim_facility USING (facility_id)
