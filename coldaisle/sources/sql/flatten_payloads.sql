-- One row per element of every batch whose text is a JSON array.
WITH arrays AS (
    SELECT batch_id, feed, loaded_at, json_extract(payloads, '$[*]') AS elements
    FROM (SELECT * REPLACE (TRY_CAST(payloads AS JSON) AS payloads) FROM payload_batches)
    WHERE json_type(payloads) = 'ARRAY'
)
SELECT batch_id,
       feed,
       loaded_at,
       (generate_subscripts(elements, 1) - 1)::INT AS element_index,
       coalesce(unnest(elements)::VARCHAR, 'null') AS raw_payload
FROM arrays
