-- Hourly facility figures with mean power times active racks.
SELECT * EXCLUDE (profile) FROM facility_hours_by_profile WHERE profile = 'refresh'
