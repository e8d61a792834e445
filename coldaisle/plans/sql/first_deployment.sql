-- What each of the thirteen tables holds after a deployment.
SELECT 'silver' AS layer, 'sensor_readings' AS table_name, count(*) AS row_count,
       min(timestamp) AS first_time, max(timestamp) AS last_time, sum(value) AS measure_total
FROM silver_sensor_readings
UNION ALL
SELECT 'silver', 'power_data', count(*), min(timestamp), max(timestamp), sum(power_kw)
FROM silver_power_data
UNION ALL
SELECT 'silver', 'facility_readings', count(*), min(timestamp), max(timestamp), sum(external_temp_c)
FROM silver_facility_readings
UNION ALL
SELECT 'gold', 'rack_performance', count(*), min(time_window), max(time_window), sum(avg_temp_c)
FROM gold_rack_performance
UNION ALL
SELECT 'gold', 'facility_summary', count(*), min(time_window), max(time_window), sum(total_power_kw)
FROM gold_facility_summary
UNION ALL
SELECT 'gold', 'datacenter_efficiency', count(*), min(time_window), max(time_window),
       sum(total_power_kw)
FROM gold_datacenter_efficiency
UNION ALL SELECT 'bronze', 'sensor_raw', count(*), NULL, NULL, NULL FROM sensor_raw
UNION ALL SELECT 'bronze', 'power_raw', count(*), NULL, NULL, NULL FROM power_raw
UNION ALL SELECT 'bronze', 'facility_raw', count(*), NULL, NULL, NULL FROM facility_raw
UNION ALL SELECT 'gold', 'dim_datacenter', count(*), NULL, NULL, NULL FROM dim_datacenter
UNION ALL SELECT 'gold', 'dim_facility', count(*), NULL, NULL, NULL FROM dim_facility
UNION ALL SELECT 'gold', 'dim_rack', count(*), NULL, NULL, NULL FROM dim_rack
UNION ALL SELECT 'gold', 'dim_sensor', count(*), NULL, NULL, NULL FROM dim_sensor
