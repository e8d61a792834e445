-- The three raw feeds in one table. payload is null where the text is not valid JSON.
SELECT *, TRY_CAST(raw_payload AS JSON) AS payload
FROM (
    SELECT 'sensor' AS feed, raw_payload, loaded_at FROM sensor_raw
    UNION ALL
    SELECT 'power', raw_payload, loaded_at FROM power_raw
    UNION ALL
    SELECT 'facility', raw_payload, loaded_at FROM facility_raw
)
