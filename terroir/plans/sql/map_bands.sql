-- Colour band per commune in the six display modes.
-- needs: match_score, enriched_cities
WITH e AS (SELECT e.*, m.score FROM enriched_cities e JOIN match_score m USING (code_commune))
SELECT code_commune, 'score' AS mode, CASE WHEN score >= 75 THEN 0 WHEN score >= 55 THEN 1 WHEN score >= 40 THEN 2
       WHEN score >= 25 THEN 3 ELSE 4 END AS band FROM e
UNION ALL SELECT code_commune, 'price', CASE WHEN prix_m2_median IS NULL THEN NULL WHEN prix_m2_median >= 9000 THEN 0
       WHEN prix_m2_median >= 6500 THEN 1 WHEN prix_m2_median >= 4500 THEN 2 WHEN prix_m2_median >= 3000 THEN 3 ELSE 4 END FROM e
UNION ALL SELECT code_commune, 'youth', CASE WHEN pct_moins25 + pct_25_64 IS NULL THEN NULL WHEN pct_moins25 + pct_25_64 >= 85 THEN 0
       WHEN pct_moins25 + pct_25_64 >= 80 THEN 1 WHEN pct_moins25 + pct_25_64 >= 75 THEN 2 ELSE 3 END FROM e
UNION ALL SELECT code_commune, 'affordability', NULL FROM e
UNION ALL SELECT code_commune, 'desserte', NULL FROM e
UNION ALL SELECT code_commune, 'equipement', NULL FROM e
