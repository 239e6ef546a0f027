-- Chart rows per commune: amenity counts, positive age shares and default-profile sub-scores out of 100.
-- needs: enriched_cities, match_score
SELECT code_commune, 'amenities' AS chart, item, CAST(coalesce(v, 0) AS DOUBLE) AS value FROM (
    SELECT code_commune, 'nb_commerces' AS item, nb_commerces AS v FROM enriched_cities
    UNION ALL SELECT code_commune, 'nb_sante', nb_sante FROM enriched_cities
    UNION ALL SELECT code_commune, 'nb_enseignement', nb_enseignement FROM enriched_cities
    UNION ALL SELECT code_commune, 'nb_supermarche', nb_supermarche FROM enriched_cities)
UNION ALL
SELECT code_commune, 'ages', item, v FROM (
    SELECT code_commune, 'pct_moins25' AS item, pct_moins25 AS v FROM enriched_cities
    UNION ALL SELECT code_commune, 'pct_25_64', pct_25_64 FROM enriched_cities
    UNION ALL SELECT code_commune, 'pct_65plus', pct_65plus FROM enriched_cities) WHERE v > 0
UNION ALL
SELECT code_commune, 'match', item, CAST(coalesce(floor(100 * s + 0.5), 0) AS DOUBLE) FROM (
    SELECT code_commune, 'budget' AS item, budget_score AS s FROM match_score
    UNION ALL SELECT code_commune, 'transport', transport_score FROM match_score
    UNION ALL SELECT code_commune, 'services', services_score FROM match_score
    UNION ALL SELECT code_commune, 'youth', youth_score FROM match_score)
