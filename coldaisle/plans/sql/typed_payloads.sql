-- Every raw row with the known keys of all feeds as typed columns.
WITH texts AS (
    SELECT *,
           json_extract_string(payload, [
               '$.facility_id', '$.rack_id', '$.sensor_id', '$.type', '$.status', '$.unit',
               '$.weather_condition', '$.power_status', '$.timestamp'
           ]) AS words,
           json_extract_string(payload, [
               '$.timestamp_ms', '$.value', '$.power_kw', '$.voltage_v', '$.current_a',
               '$.cooling_kw', '$.external_temp_c', '$.external_humidity'
           ]) AS number_texts
    FROM raw_payloads
), parsed AS (
    SELECT *,
           [
               CASE WHEN regexp_full_match(text, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?')
                         AND isfinite(TRY_CAST(text AS DOUBLE))
                    THEN TRY_CAST(text AS DOUBLE) END
               FOR text IN number_texts
           ] AS numbers
    FROM texts
)
SELECT feed, raw_payload, loaded_at, payload,
       words[1] AS facility_id,
       words[2] AS rack_id,
       words[3] AS sensor_id,
       words[4] AS type,
       words[5] AS status,
       words[6] AS unit,
       words[7] AS weather_condition,
       words[8] AS power_status,
       numbers[1] AS timestamp_ms,
       numbers[2] AS value,
       numbers[3] AS power_kw,
       numbers[4] AS voltage_v,
       numbers[5] AS current_a,
       numbers[6] AS cooling_kw,
       numbers[7] AS external_temp_c,
       numbers[8] AS external_humidity,
       CASE WHEN timestamp_ms = floor(timestamp_ms)
                 AND timestamp_ms BETWEEN -62135596800000 AND 253402300799999
            THEN make_timestamptz(timestamp_ms::BIGINT * 1000) END AS epoch_time,
       coalesce(
           epoch_time,
           CASE WHEN feed = 'power' AND regexp_full_match(
                    words[9],
                    '\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d{1,6})?)?(Z|[+-]\d\d(:?\d\d)?)?')
                THEN TRY_CAST(words[9] AS TIMESTAMPTZ) END
       ) AS timestamp
FROM parsed
