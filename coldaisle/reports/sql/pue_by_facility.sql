-- Mean hourly PUE per facility.
SELECT facility_id, avg(pue) AS avg_pue FROM gold_facility_summary GROUP BY facility_id
