-- Racks that are more than 5 degrees above their facility's median at least half the time.
WITH compared AS (
    SELECT facility_id, rack_id, avg_temp_c - median(avg_temp_c) OVER facility_hour AS excess
    FROM gold_rack_performance
    WHERE facility_id IS NOT NULL AND avg_temp_c IS NOT NULL
    WINDOW facility_hour AS (PARTITION BY facility_id, time_window)
    QUALIFY count(*) OVER facility_hour >= 3
)
SELECT facility_id, rack_id,
       count(*) AS compared_hours,
       count(*) FILTER (round(excess, 9) > 5) AS hot_hours,
       avg(excess) AS mean_excess_c
FROM compared
GROUP BY facility_id, rack_id
HAVING compared_hours >= 12 AND hot_hours >= compared_hours / 2
