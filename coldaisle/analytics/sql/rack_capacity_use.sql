-- Every listed rack's draw against its least positive rating.
WITH racks AS (
    SELECT rack_id, min(capacity_kw) FILTER (capacity_kw > 0) AS capacity_kw
    FROM dim_rack
    WHERE rack_id IS NOT NULL
    GROUP BY rack_id
)
SELECT rack_id, capacity_kw,
       count(power_kw) AS readings,
       avg(power_kw) AS avg_power_kw,
       list(power_kw ORDER BY power_kw NULLS LAST)[(95 * readings + 99) // 100] AS p95_power_kw,
       max(power_kw) AS max_power_kw,
       p95_power_kw / capacity_kw AS p95_use,
       if(capacity_kw IS NULL, NULL, count(*) FILTER (power_kw > capacity_kw)) AS overloads
FROM racks
LEFT JOIN silver_power_data USING (rack_id)
GROUP BY rack_id, capacity_kw
