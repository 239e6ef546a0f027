-- Communes ranked by default-profile score, price (nulls last) and code.
-- needs: match_score
SELECT row_number() OVER (ORDER BY score DESC, prix_m2_median DESC NULLS LAST, code_commune) AS rank,
       code_commune, code_departement, score, passes, prix_m2_median
FROM match_score
