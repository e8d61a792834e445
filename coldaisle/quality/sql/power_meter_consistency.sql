-- Reported power against voltage times current, per rack.
SELECT rack_id,
       count(*) AS readings,
       count(*) FILTER (round(abs(implied_kw - power_kw) - 0.05 * abs(power_kw), 9) > 0)
           AS mismatches,
       avg(power_kw) AS avg_power_kw,
       avg(implied_kw) AS avg_implied_kw,
       mismatches > readings / 2 AS suspect
FROM (SELECT *, voltage_v * current_a / 1000 AS implied_kw FROM silver_power_data)
WHERE rack_id IS NOT NULL AND power_kw IS NOT NULL AND implied_kw IS NOT NULL
GROUP BY rack_id
