-- One datacenter's facility-hours up to 00:00 of its latest date.
SELECT hours.*, datacenter_id, total_power_kw / nullif(racks_active, 0) AS avg_power_per_rack
FROM gold_facility_summary AS hours
JOIN dim_facility USING (facility_id)
WHERE datacenter_id = 'DC-AVR'
QUALIFY time_window <= date_trunc('day', max(time_window) OVER ())
