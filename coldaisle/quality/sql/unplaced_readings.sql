-- The readings whose rack reaches no listed facility.
WITH racks AS (
    SELECT feed, rack_id,
           count(*) AS readings, min(timestamp) AS first_time, max(timestamp) AS last_time
    FROM typed_payloads
    WHERE feed = 'power' OR (feed = 'sensor' AND status = 'Normal')
    GROUP BY ALL
), placed AS (
    SELECT rack_id FROM dim_rack JOIN dim_facility USING (facility_id)
), unplaced AS (
    SELECT *,
           CASE WHEN rack_id IS NULL THEN 'no_rack_id'
                WHEN rack_id IN (SELECT rack_id FROM dim_rack) THEN 'unknown_facility'
                ELSE 'unknown_rack' END AS reason,
           'abcdefghijklmnopqrstuvwxyz' AS letters
    FROM racks
    ANTI JOIN placed USING (rack_id)
)
SELECT feed, rack_id, reason, readings, first_time, last_time,
       (
           SELECT min(listed.rack_id)
           FROM dim_rack AS listed
           WHERE reason = 'unknown_rack'
             AND translate(trim(listed.rack_id, ' '), letters, upper(letters))
                 = translate(trim(unplaced.rack_id, ' '), letters, upper(letters))
       ) AS likely_rack_id
FROM unplaced
