-- The rejected raw rows, each with the first reason that applies.
WITH checked AS (
    SELECT *,
           CASE feed
               WHEN 'sensor' THEN MAP {'timestamp_ms': epoch(epoch_time), 'value': value}
               WHEN 'power' THEN MAP {
                   'timestamp_ms': epoch(epoch_time), 'power_kw': power_kw, 'voltage_v': voltage_v,
                   'current_a': current_a, 'cooling_kw': cooling_kw}
               ELSE MAP {
                   'timestamp_ms': epoch(epoch_time), 'external_temp_c': external_temp_c,
                   'external_humidity': external_humidity}
           END AS numbers
    FROM typed_payloads
), with_bad_key AS (
    SELECT *,
           list_min([
               entry.key FOR entry IN map_entries(numbers)
               IF entry.value IS NULL AND json_extract_string(payload, '$.' || entry.key) IS NOT NULL
           ]) AS bad_key
    FROM checked
)
SELECT feed, raw_payload, loaded_at,
       CASE WHEN payload IS NULL THEN 'not_json'
            WHEN json_type(payload) <> 'OBJECT' THEN 'not_object'
            WHEN bad_key IS NOT NULL THEN 'bad_number'
            WHEN if(feed = 'facility', facility_id, rack_id) IS NULL THEN 'no_id'
            WHEN timestamp IS NULL THEN 'no_time' END AS reason,
       bad_key
FROM with_bad_key
WHERE reason IS NOT NULL
