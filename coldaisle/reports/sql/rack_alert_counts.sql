-- The number of rack-hours and of each kind of alert per profile.
SELECT profile,
       count(rack_id) AS rack_hours,
       count(*) FILTER (anomalous) AS anomalies,
       count(*) FILTER (reads_zero) AS broken
FROM (SELECT unnest(['initial', 'refresh']) AS profile)
LEFT JOIN rack_hours_in_default_range USING (profile)
GROUP BY profile
