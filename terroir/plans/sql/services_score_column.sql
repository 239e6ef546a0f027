-- Amenity sub-score per commune.
-- needs: match_score
SELECT code_commune, services_score FROM match_score
