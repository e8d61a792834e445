-- The highest hourly sum of rack means per facility and date.
WITH rack_means AS (
    SELECT facility_id, rack_id, date_trunc('hour', timestamp) AS hour, avg(power_kw) AS kw
    FROM silver_power_data
    JOIN facility_racks USING (rack_id)
    WHERE timestamp IS NOT NULL AND power_kw IS NOT NULL
    GROUP BY ALL
), demand AS (
    SELECT facility_id, hour, sum(kw) AS kw FROM rack_means GROUP BY facility_id, hour
)
SELECT facility_id,
       hour::DATE AS reading_date,
       count(*) AS hours_observed,
       max(kw) AS peak_kw,
       first(hour ORDER BY round(kw, 9) DESC, hour) AS peak_hour,
       avg(kw) AS mean_kw,
       mean_kw / nullif(peak_kw, 0) AS load_factor
FROM demand
GROUP BY facility_id, reading_date
