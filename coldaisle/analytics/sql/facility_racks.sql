-- The distinct pairs of a rack and a facility.
SELECT DISTINCT rack_id, facility_id
FROM dim_rack
WHERE rack_id IS NOT NULL AND facility_id IS NOT NULL
