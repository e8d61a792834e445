-- Power, cooling and PUE at each level of the hierarchy.
WITH levels AS (
    SELECT CASE grouping(datacenter_id, facility_id, rack_id)
               WHEN 0 THEN 'rack' WHEN 1 THEN 'facility' WHEN 3 THEN 'datacenter' ELSE 'fleet'
           END AS hierarchy_level,
           datacenter_id, facility_id, rack_id,
           count(*) AS readings,
           count(DISTINCT rack_id) AS racks,
           fsum(power_kw) AS total_power_kw,
           fsum(cooling_kw) AS cooling_kw
    FROM placed_power
    GROUP BY ROLLUP (datacenter_id, facility_id, rack_id)
)
SELECT hierarchy_level, datacenter_id, facility_id, rack_id,
       (SELECT min(name) FROM dim_datacenter WHERE datacenter_id = levels.datacenter_id)
           AS datacenter_name,
       readings, racks, total_power_kw, cooling_kw,
       1 + cooling_kw / nullif(total_power_kw, 0) AS pue
FROM levels
