-- The rows of all four dimensions.
SELECT dimension, member_id, parent_id, label, location, floors, capacity_kw, unit, calibration_date
FROM (
    SELECT 'dim_datacenter' AS dimension, datacenter_id AS member_id, name AS label, location
    FROM dim_datacenter
    UNION ALL BY NAME
    SELECT 'dim_facility' AS dimension, facility_id AS member_id, datacenter_id AS parent_id,
           name AS label, floors
    FROM dim_facility
    UNION ALL BY NAME
    SELECT 'dim_rack' AS dimension, rack_id AS member_id, facility_id AS parent_id,
           position AS label, capacity_kw
    FROM dim_rack
    UNION ALL BY NAME
    SELECT 'dim_sensor' AS dimension, sensor_id AS member_id, rack_id AS parent_id,
           type AS label, unit, calibration_date
    FROM dim_sensor
)
