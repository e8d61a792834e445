-- The rack table over both loads, with what the second load did to each row.
WITH arrivals AS (
    SELECT rack_id,
           date_trunc('hour', timestamp) AS time_window,
           count(DISTINCT feed) FILTER (loaded_at < '2025-04-05') AS feeds_in_first_load,
           bool_or(loaded_at >= '2025-04-05') AS in_second_load
    FROM typed_payloads
    WHERE feed = 'power' OR (feed = 'sensor' AND status = 'Normal')
    GROUP BY ALL
)
SELECT racks.*,
       CASE WHEN feeds_in_first_load < 2 THEN 'inserted'
            WHEN in_second_load THEN 'revised'
            ELSE 'kept' END AS merge_action
FROM gold_rack_performance AS racks
JOIN arrivals USING (rack_id, time_window)
