-- The texts that a feed delivered more than once.
SELECT feed, raw_payload,
       count(*) AS copies, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM raw_payloads
WHERE raw_payload IS NOT NULL
GROUP BY feed, raw_payload
HAVING copies > 1
