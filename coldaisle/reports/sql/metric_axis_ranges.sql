-- The extremes of the four trend metrics, and their padded ranges.
WITH racks AS (
    SELECT * FROM rack_hours_in_default_range WHERE profile = 'initial'
), extremes (report, metric, min_value, max_value, low_factor, high_factor, margin) AS (
    SELECT 'facility', 'avg_power_per_rack', min(total_power_kw / racks_active),
           max(total_power_kw / racks_active), 0.9, 1.05, 0
    FROM facility_hours_in_default_range
    UNION ALL
    SELECT 'facility', 'avg_temp_c', min(avg_temp_c), max(avg_temp_c), 1, 1, 1
    FROM facility_hours_in_default_range
    UNION ALL
    SELECT 'rack', 'avg_temp_c', if(count(*) = 0, 0, min(avg_temp_c)),
           if(count(*) = 0, 1, max(avg_temp_c)), 1, 1, 1
    FROM racks
    UNION ALL
    SELECT 'rack', 'efficiency', if(count(*) = 0, 0, min(efficiency)),
           if(count(*) = 0, 1, max(efficiency)), 1, 1, 0.05
    FROM racks
)
SELECT report, metric, min_value, max_value,
       min_value * low_factor - margin AS range_low,
       max_value * high_factor + margin AS range_high
FROM extremes
