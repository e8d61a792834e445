-- The power readings that have sensor readings in their rack-hour.
SELECT * EXCLUDE (matched) FROM power_with_climate WHERE matched
