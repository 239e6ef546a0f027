-- Rail sub-score per commune.
-- needs: match_score
SELECT code_commune, transport_score FROM match_score
