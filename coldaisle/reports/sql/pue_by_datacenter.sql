-- Mean daily PUE per datacenter.
SELECT datacenter_id, avg(pue) AS avg_pue, count(pue) AS pue_days
FROM gold_datacenter_efficiency
WHERE time_window IS NOT NULL
GROUP BY datacenter_id
