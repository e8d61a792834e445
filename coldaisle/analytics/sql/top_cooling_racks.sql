-- The three racks with the highest mean cooling per facility and date.
WITH rack_days AS (
    SELECT facility_id, timestamp::DATE AS reading_date, rack_id, avg(cooling_kw) AS avg_cooling_kw
    FROM silver_power_data
    JOIN facility_racks USING (rack_id)
    WHERE timestamp IS NOT NULL AND cooling_kw IS NOT NULL
    GROUP BY ALL
)
SELECT facility_id, reading_date,
       row_number() OVER (facility_day ORDER BY round(avg_cooling_kw, 9) DESC, rack_id)::INT
           AS cooling_rank,
       rack_id, avg_cooling_kw,
       avg_cooling_kw / nullif(sum(avg_cooling_kw) OVER facility_day, 0) AS facility_share
FROM rack_days
WINDOW facility_day AS (PARTITION BY facility_id, reading_date)
QUALIFY cooling_rank <= 3
