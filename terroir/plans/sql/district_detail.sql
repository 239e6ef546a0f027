-- Latest district row with its yearly history and affordability, oldest first.
-- needs: district_metrics
WITH h AS (
    SELECT code_arrondissement, list({'year': year, 'prix_m2_median': prix_m2_median, 'nb_transactions': nb_transactions,
                                      'affordability_years': affordability_years,
                                      'affordability_class': affordability_class} ORDER BY year NULLS FIRST) AS history
    FROM district_metrics GROUP BY 1
), l AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY code_arrondissement ORDER BY year DESC) AS rn
                   FROM district_metrics WHERE year IS NOT NULL) WHERE rn = 1
)
SELECT l.code_arrondissement, l.nom_arrondissement, l.code_commune_parent, l.year, l.prix_m2_median,
       l.affordability_years, h.history
FROM l JOIN h USING (code_arrondissement)
