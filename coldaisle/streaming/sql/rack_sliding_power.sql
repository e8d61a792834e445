-- Distinct power payloads in one-hour windows that start every half hour.
WITH once AS (
    SELECT DISTINCT raw_payload, rack_id, power_kw,
           time_bucket(INTERVAL 30 MINUTES, timestamp) AS half_hour
    FROM typed_payloads
    WHERE feed = 'power' AND rack_id IS NOT NULL AND timestamp IS NOT NULL AND power_kw IS NOT NULL
), windowed AS (
    SELECT *, unnest([half_hour, half_hour - INTERVAL 30 MINUTES]) AS window_start FROM once
)
SELECT rack_id, window_start,
       count(*) AS readings, avg(power_kw) AS avg_power_kw, max(power_kw) AS max_power_kw
FROM windowed
GROUP BY ALL
