-- The facility summary, once per listing of the facility.
SELECT hours.*, datacenter_id
FROM gold_facility_summary AS hours
JOIN dim_facility USING (facility_id)
