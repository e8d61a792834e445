-- The rows of all three gold tables.
SELECT 'datacenter_efficiency' AS table_name, * FROM gold_datacenter_efficiency
UNION ALL BY NAME
SELECT 'facility_summary' AS table_name, * FROM gold_facility_summary
UNION ALL BY NAME
SELECT 'rack_performance' AS table_name, * FROM gold_rack_performance
