-- The least-squares efficiency trend of each rack.
SELECT * EXCLUDE (slope),
       CASE WHEN hours_observed = 1 THEN NULL WHEN abs(slope) <= 1e-9 THEN 0 ELSE slope END
           AS slope_per_day,
       hours_observed >= 24 AND slope < -0.005 AS declining
FROM (
    SELECT facility_id, rack_id,
           count(*) AS hours_observed,
           avg(efficiency) AS avg_efficiency,
           regr_slope(efficiency, epoch(time_window) / 3600) * 24 AS slope
    FROM gold_rack_performance
    WHERE efficiency IS NOT NULL
    GROUP BY facility_id, rack_id
)
