-- First page (50) of communes by median price descending, nulls last, then code.
-- needs: enriched_cities
SELECT * FROM (
    SELECT row_number() OVER (ORDER BY prix_m2_median DESC NULLS LAST, code_commune) AS position, code_commune,
           nom_commune, code_departement, prix_m2_median, nb_transactions, population, affordability_years,
           revenu_median, distance_gare_km, pct_moins25
    FROM enriched_cities
) WHERE position <= 50
