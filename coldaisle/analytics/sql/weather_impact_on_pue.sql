-- Each facility's means per situation.
SELECT facility_id,
       coalesce(weather.situation, 'unknown') AS situation,
       count(*) AS hours_observed,
       avg(pue) AS avg_pue,
       avg(avg_temp_c) AS avg_temp_c,
       avg(external_temp_c) AS avg_external_temp_c
FROM gold_facility_summary
LEFT JOIN hourly_weather AS weather USING (facility_id, time_window)
WHERE time_window IS NOT NULL
GROUP BY facility_id, weather.situation
