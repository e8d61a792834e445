-- Hourly rack figures from healthy sensor readings.
SELECT * EXCLUDE (profile) FROM rack_hours_by_profile WHERE profile = 'initial'
