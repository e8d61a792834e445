-- Power readings, once per path to a datacenter, with how often that path is listed.
SELECT rack_id, power_kw, cooling_kw, timestamp, facility_id, datacenter_id, listings
FROM silver_power_data
JOIN (
    SELECT rack_id, facility_id, datacenter_id, count(*) AS listings
    FROM dim_rack
    JOIN dim_facility USING (facility_id)
    GROUP BY ALL
) USING (rack_id)
