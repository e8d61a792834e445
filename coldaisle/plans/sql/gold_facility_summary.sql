-- Hourly facility figures with summed power.
SELECT * EXCLUDE (profile) FROM facility_hours_by_profile WHERE profile = 'initial'
