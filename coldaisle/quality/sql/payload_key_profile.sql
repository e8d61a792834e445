-- Each feed's top-level keys by JSON type.
WITH objects AS (
    SELECT *, count(*) OVER (PARTITION BY feed) AS feed_objects
    FROM raw_payloads
    WHERE json_type(payload) = 'OBJECT'
), entries AS (
    SELECT feed, loaded_at, feed_objects,
           unnest(json_keys(payload)) AS payload_key,
           unnest(json_type(payload, '$.*')) AS stored_type
    FROM objects
)
SELECT feed, payload_key,
       CASE WHEN stored_type = 'VARCHAR' THEN 'string'
            WHEN stored_type IN ('BOOLEAN', 'NULL', 'ARRAY', 'OBJECT') THEN lower(stored_type)
            ELSE 'number' END AS json_type,
       count(*) AS payload_count,
       count(*) / any_value(feed_objects) AS share,
       min(loaded_at) AS first_loaded_at,
       max(loaded_at) AS last_loaded_at
FROM entries
GROUP BY ALL
