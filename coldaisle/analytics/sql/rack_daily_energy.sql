-- Each point's power, held until the next point for an hour at most, summed per date.
WITH points AS (
    SELECT rack_id, timestamp, avg(power_kw) AS kw
    FROM silver_power_data
    WHERE rack_id IS NOT NULL AND timestamp IS NOT NULL AND power_kw IS NOT NULL
    GROUP BY ALL
), spans AS (
    SELECT *,
           least(
               lead(timestamp, 1, timestamp) OVER (PARTITION BY rack_id ORDER BY timestamp),
               timestamp + INTERVAL 1 HOUR
           ) AS until
    FROM points
), by_day AS (
    SELECT *, date_trunc('day', timestamp) + to_days(unnest([0, 1])) AS day FROM spans
), held AS (
    SELECT *,
           (epoch_us(least(until, day + INTERVAL 1 DAY)) - epoch_us(greatest(timestamp, day)))
               / 3.6e9 AS hours
    FROM by_day
)
SELECT rack_id, day::DATE AS reading_date, sum(hours) AS covered_hours, sum(kw * hours) AS energy_kwh
FROM held
WHERE hours > 0
GROUP BY ALL
