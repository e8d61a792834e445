-- Hourly rack figures from all sensor readings.
SELECT * EXCLUDE (profile) FROM rack_hours_by_profile WHERE profile = 'refresh'
