-- The facility summary up to 00:00 of its latest date.
SELECT * FROM gold_facility_summary
QUALIFY time_window <= date_trunc('day', max(time_window) OVER ())
