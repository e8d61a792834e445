-- Both profiles' facility figures beside the sum of the racks' mean power.
WITH rack_means AS (
    SELECT facility_id, rack_id, date_trunc('hour', timestamp) AS time_window, avg(power_kw) AS kw
    FROM silver_power_data
    JOIN facility_racks USING (rack_id)
    GROUP BY ALL
), metered AS (
    SELECT facility_id, time_window, sum(kw) AS metered_power_kw FROM rack_means GROUP BY ALL
), profiles AS (
    SELECT facility_id, time_window,
           max(total_power_kw) FILTER (profile = 'initial') AS initial_power_kw,
           max(total_power_kw) FILTER (profile = 'refresh') AS refresh_power_kw,
           max(avg_temp_c) FILTER (profile = 'initial') AS initial_temp_c,
           max(avg_temp_c) FILTER (profile = 'refresh') AS refresh_temp_c
    FROM facility_hours_by_profile
    GROUP BY facility_id, time_window
)
SELECT profiles.facility_id, profiles.time_window,
       initial_power_kw, refresh_power_kw, metered_power_kw,
       initial_power_kw / nullif(metered_power_kw, 0) AS inflation,
       initial_temp_c, refresh_temp_c
FROM profiles
JOIN metered ON metered.facility_id = profiles.facility_id
            AND metered.time_window IS NOT DISTINCT FROM profiles.time_window
