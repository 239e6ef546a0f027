-- First page (50) of districts at their latest year, by code.
-- needs: district_metrics
SELECT * FROM (
    SELECT row_number() OVER (ORDER BY code_arrondissement) AS position, code_arrondissement, nom_arrondissement,
           code_commune_parent, year, prix_m2_median, nb_transactions, population, affordability_years, revenu_median
    FROM (SELECT *, row_number() OVER (PARTITION BY code_arrondissement ORDER BY year DESC) AS rn
          FROM district_metrics WHERE year IS NOT NULL) WHERE rn = 1
) WHERE position <= 50
