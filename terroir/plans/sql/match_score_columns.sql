-- Match score columns for the default profile, in query column order.
-- needs: match_score
SELECT code_commune, budget_score, transport_score, services_score, youth_score, score, reachable_surface FROM match_score
