-- Delays from reading to load, per feed and load date.
WITH delays AS (
    SELECT feed, loaded_at::DATE AS load_date,
           (epoch_us(loaded_at) - epoch_us(timestamp)) / 1e6 AS delay
    FROM typed_payloads
), days AS (
    SELECT feed, load_date,
           count(*) AS row_count,
           count(*) FILTER (delay IS NULL) AS untimed,
           count(*) FILTER (delay < 0) AS ahead,
           count(*) FILTER (delay BETWEEN 0 AND 60) AS on_time,
           count(*) FILTER (delay > 60) AS late,
           list(delay ORDER BY delay) FILTER (delay >= 0) AS ascending
    FROM delays
    GROUP BY feed, load_date
)
SELECT * EXCLUDE (ascending),
       ascending[(len(ascending) + 1) // 2] AS median_delay_s,
       ascending[(95 * len(ascending) + 99) // 100] AS p95_delay_s,
       ascending[-1] AS max_delay_s
FROM days
