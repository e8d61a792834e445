-- Facilities by mean PUE, with the target and the rating bands.
SELECT facility_id, avg_pue,
       row_number() OVER (ORDER BY settled NULLS LAST, facility_id) AS pue_rank,
       settled < 1.5 AS efficient,
       CASE WHEN settled < 1.3 THEN 'Excellent'
            WHEN settled < 1.6 THEN 'Good'
            WHEN settled <= 2.0 THEN 'Moderate'
            WHEN settled > 2.0 THEN 'Poor' END AS rating
FROM (
    SELECT facility_id, avg(pue) AS avg_pue, round(avg(pue), 9) AS settled
    FROM facility_hours_in_default_range
    GROUP BY facility_id
)
