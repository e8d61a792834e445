-- Each power reading with the best of its facility's weather readings of the last two hours.
WITH readings AS MATERIALIZED (
    SELECT *, row_number() OVER () AS reading
    FROM silver_power_data
    JOIN facility_racks USING (rack_id)
    WHERE timestamp IS NOT NULL
)
SELECT readings.facility_id, rack_id, readings.timestamp, power_kw, cooling_kw,
       weather.timestamp AS weather_time, external_temp_c, external_humidity
FROM readings
LEFT JOIN silver_facility_readings AS weather
       ON weather.facility_id = readings.facility_id
      AND weather.timestamp BETWEEN readings.timestamp - INTERVAL 2 HOURS AND readings.timestamp
      AND external_temp_c IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY reading
    ORDER BY weather_time DESC, external_temp_c DESC, external_humidity DESC NULLS LAST
)
