SELECT batch_id, feed, loaded_at, outcome,
       coalesce(elements, 0) AS elements,
       coalesce(non_objects, 0) AS non_objects,
       CASE WHEN outcome = 'loaded' THEN nullif(first_id, batch_id) END AS redelivery_of
FROM (
    SELECT *,
           CASE WHEN feed NOT IN ('sensor', 'power', 'facility') THEN 'unknown_feed'
                WHEN NOT coalesce(json_valid(payloads), false) THEN 'not_json'
                WHEN json_type(payloads) <> 'ARRAY' THEN 'not_array'
                WHEN json_array_length(payloads) = 0 THEN 'empty'
                ELSE 'loaded' END AS outcome,
           first(batch_id) OVER (PARTITION BY feed, payloads ORDER BY loaded_at, batch_id) AS first_id
    FROM payload_batches)
LEFT JOIN (
    SELECT batch_id, count(*) AS elements,
           count(*) FILTER (json_type(raw_payload) <> 'OBJECT') AS non_objects
    FROM bronze_ingest_batches
    GROUP BY batch_id) USING (batch_id)
