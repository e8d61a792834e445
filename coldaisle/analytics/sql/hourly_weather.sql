-- Each facility-hour's mean outdoor temperature and worst situation.
SELECT facility_id,
       date_trunc('hour', timestamp) AS time_window,
       avg(external_temp_c) AS external_temp_c,
       CASE WHEN bool_or(power_status = 'Partial Outage') THEN 'outage'
            WHEN bool_or(weather_condition = 'Heat Alert') THEN 'heat_alert'
            ELSE 'normal' END AS situation
FROM silver_facility_readings
GROUP BY facility_id, time_window
