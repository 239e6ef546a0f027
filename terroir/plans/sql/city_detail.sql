-- Enriched row with yearly history and monthly trend, oldest first; empty lists when none.
-- needs: enriched_cities, city_metrics, monthly_trend
WITH h AS (
    SELECT code_commune, list({'year': year, 'prix_m2_median': prix_m2_median, 'prix_m2_mean': prix_m2_mean,
                               'nb_transactions': nb_transactions, 'affordability_years': affordability_years,
                               'revenu_median': revenu_median} ORDER BY year NULLS FIRST) AS history
    FROM city_metrics WHERE code_commune IS NOT NULL GROUP BY 1
), t AS (
    SELECT code_commune, list({'year': year, 'month': month, 'prix_m2_median': prix_m2_median,
                               'nb_transactions': nb_transactions} ORDER BY year NULLS FIRST, month NULLS FIRST) AS trend
    FROM monthly_trend WHERE code_commune IS NOT NULL GROUP BY 1
)
SELECT e.code_commune, e.nom_commune, e.year, e.prix_m2_median, e.affordability_class, e.desserte_class,
       e.niveau_equipement, coalesce(h.history, []) AS history, coalesce(t.trend, []) AS trend
FROM enriched_cities e LEFT JOIN h USING (code_commune) LEFT JOIN t USING (code_commune)
