-- The sum and mean of power and of cooling per rack id.
SELECT rack_id,
       count(*) AS readings,
       sum(power_kw) AS total_power_kw,
       avg(power_kw) AS avg_power_kw,
       sum(cooling_kw) AS total_cooling_kw,
       avg(cooling_kw) AS avg_cooling_kw
FROM silver_power_data
GROUP BY rack_id
