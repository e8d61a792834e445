-- The connected groups of a facility's racks whose temperatures correlate.
WITH RECURSIVE temperatures AS (
    SELECT facility_id, rack_id, time_window, avg_temp_c AS temp_c
    FROM gold_rack_performance
    WHERE facility_id IS NOT NULL AND avg_temp_c IS NOT NULL
), linked AS MATERIALIZED (
    SELECT facility_id, one.rack_id, other.rack_id AS partner
    FROM temperatures AS one
    JOIN temperatures AS other USING (facility_id, time_window)
    WHERE one.rack_id <> other.rack_id
    GROUP BY facility_id, one.rack_id, other.rack_id
    HAVING count(*) >= 12
       AND max(one.temp_c) - min(one.temp_c) >= 1e-9
       AND max(other.temp_c) - min(other.temp_c) >= 1e-9
       AND round(corr(one.temp_c, other.temp_c), 9) >= 0.8
), reached (facility_id, rack_id, origin) AS (
    SELECT DISTINCT facility_id, rack_id, rack_id FROM temperatures
    UNION
    SELECT facility_id, partner, origin FROM reached JOIN linked USING (facility_id, rack_id)
)
SELECT facility_id, rack_id,
       min(origin) AS zone_id,
       count(DISTINCT origin) AS zone_size,
       count(DISTINCT partner) AS links
FROM reached
LEFT JOIN linked USING (facility_id, rack_id)
GROUP BY facility_id, rack_id
