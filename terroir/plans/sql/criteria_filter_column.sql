-- Hard-criteria flag per commune for the default profile (no criterion, all pass).
-- needs: match_score
SELECT code_commune, passes FROM match_score
