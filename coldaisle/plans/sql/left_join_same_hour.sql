-- All power readings, with or without sensor readings in their rack-hour.
SELECT * EXCLUDE (matched) FROM power_with_climate
