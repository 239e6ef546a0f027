-- Facility counts for the default amenity vintage (2024).
-- needs: facility_counts
SELECT * FROM facility_counts WHERE year = 2024
