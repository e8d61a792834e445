-- Headline figures over all datacenters and dates.
SELECT min(time_window)::DATE AS start_date,
       max(time_window)::DATE AS end_date,
       avg(pue) AS avg_pue,
       avg(efficiency) AS avg_efficiency,
       coalesce(sum(total_power_kw), 0) AS total_power_kw,
       coalesce(sum(cooling_kw), 0) AS total_cooling_kw
FROM gold_datacenter_efficiency
WHERE time_window IS NOT NULL
