-- Comparison of Paris districts at their latest year, by median price descending, nulls last, then code.
-- needs: district_metrics
WITH l AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY code_arrondissement ORDER BY year DESC) AS rn
                   FROM district_metrics WHERE year IS NOT NULL) WHERE rn = 1 AND code_departement = '75'
)
SELECT row_number() OVER (ORDER BY prix_m2_median DESC NULLS LAST, code_arrondissement) AS position,
       code_arrondissement, regexp_replace(nom_arrondissement, '\s*[Aa][Rr][Rr][Oo][Nn][Dd][Ii][Ss][Ss][Ee][Mm][Ee][Nn][Tt]$', '') AS nom,
       prix_m2_median, surface_median, revenu_median, population, nb_transactions, affordability_years, m2_par_an,
       affordability_class
FROM l
