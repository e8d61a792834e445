-- The members that each report offers, with the dates of its whole gold table.
WITH listed AS (
    SELECT * FROM gold_facility_summary JOIN dim_facility USING (facility_id)
), members AS (
    SELECT 'datacenter' AS report, 'datacenter' AS member_kind, datacenter_id AS member_id
    FROM gold_datacenter_efficiency
    UNION SELECT 'facility', 'facility', facility_id FROM listed
    UNION SELECT 'facility', 'datacenter', datacenter_id FROM listed
    UNION SELECT 'rack', 'facility', facility_id
    FROM rack_hours_in_default_range
    WHERE profile = 'initial'
), buckets AS (
    SELECT 'datacenter' AS report, time_window FROM gold_datacenter_efficiency
    UNION SELECT 'facility', time_window FROM gold_facility_summary
    UNION SELECT 'rack', time_window FROM gold_rack_performance
), dates AS (
    SELECT report, min(time_window)::DATE AS first_date, max(time_window)::DATE AS last_date
    FROM buckets
    GROUP BY report
)
SELECT report, member_kind, member_id,
       count(*) OVER (PARTITION BY report, member_kind) AS member_count,
       first_date, last_date
FROM members
JOIN dates USING (report)
