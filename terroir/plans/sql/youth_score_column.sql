-- Demographic fit sub-score per commune.
-- needs: match_score
SELECT code_commune, youth_score FROM match_score
