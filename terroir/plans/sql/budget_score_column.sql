-- Budget sub-score per commune for the default profile (no budget).
-- needs: match_score
SELECT code_commune, budget_score FROM match_score
