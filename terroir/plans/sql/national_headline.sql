-- National headline row over the enriched communes.
-- needs: enriched_cities
WITH w AS (
    SELECT CAST(max(year) AS SMALLINT) AS year, CAST(max(insee_ref_year) AS SMALLINT) AS insee_ref_year,
           CAST(max(revenu_ref_year) AS SMALLINT) AS revenu_ref_year, CAST(sum(population) AS BIGINT) AS population,
           round(sum(CAST(revenu_median AS DECIMAL(20, 2)) * population) / nullif(sum(population), 0), 0)::DOUBLE AS revenu_median,
           round(sum(CAST(prix_m2_median AS DECIMAL(20, 2)) * nb_transactions) / nullif(sum(nb_transactions), 0), 1)::DOUBLE AS prix_m2_median,
           round(sum(CAST(prix_m2_mean AS DECIMAL(20, 2)) * nb_transactions) / nullif(sum(nb_transactions), 0), 1)::DOUBLE AS prix_m2_mean,
           round(sum(CAST(surface_median AS DECIMAL(20, 2)) * nb_transactions) / nullif(sum(nb_transactions), 0), 1)::DOUBLE AS surface_median,
           CAST(sum(nb_transactions) AS BIGINT) AS nb_transactions,
           round(sum(CAST(affordability_years AS DECIMAL(20, 2)) * population) / nullif(sum(population), 0), 1)::DOUBLE AS affordability_years,
           round(sum(CAST(m2_par_an AS DECIMAL(20, 2)) * population) / nullif(sum(population), 0), 1)::DOUBLE AS m2_par_an,
           CAST(sum(nb_gares) AS BIGINT) AS nb_gares,
           CAST(sum(nb_total_equipements) AS BIGINT) AS nb_total_equipements, CAST(sum(nb_sante) AS BIGINT) AS nb_sante,
           CAST(sum(nb_commerces) AS BIGINT) AS nb_commerces, CAST(sum(nb_enseignement) AS BIGINT) AS nb_enseignement,
           CAST(sum(nb_supermarche) AS BIGINT) AS nb_supermarche,
           round(sum(CAST(pct_moins25 AS DECIMAL(20, 2)) * population) / nullif(sum(population), 0), 1)::DOUBLE AS pct_moins25,
           round(sum(CAST(pct_25_64 AS DECIMAL(20, 2)) * population) / nullif(sum(population), 0), 1)::DOUBLE AS pct_25_64,
           round(sum(CAST(pct_65plus AS DECIMAL(20, 2)) * population) / nullif(sum(population), 0), 1)::DOUBLE AS pct_65plus
    FROM enriched_cities
), modal AS (
    SELECT attribute, arg_max(label, n) AS label FROM (
        SELECT 'affordability_class' AS attribute, affordability_class AS label, sum(nb_transactions) AS n FROM enriched_cities WHERE affordability_class IS NOT NULL GROUP BY 2
        UNION ALL SELECT 'desserte_class', desserte_class, sum(nb_transactions) FROM enriched_cities WHERE desserte_class IS NOT NULL GROUP BY 2
        UNION ALL SELECT 'niveau_equipement', niveau_equipement, sum(nb_transactions) FROM enriched_cities WHERE niveau_equipement IS NOT NULL GROUP BY 2
    ) GROUP BY attribute
)
SELECT 'FR' AS code_commune, year, 'France entière' AS nom_commune, 'FR' AS code_departement, NULL AS region, population,
       insee_ref_year, NULL AS type_commune, revenu_median, revenu_ref_year, affordability_years, m2_par_an,
       (SELECT label FROM modal WHERE attribute = 'affordability_class') AS affordability_class,
       prix_m2_median, prix_m2_mean, surface_median, nb_transactions, NULL AS longitude, NULL AS latitude, nb_gares,
       NULL AS distance_gare_km, NULL AS gare_proche_nom,
       (SELECT label FROM modal WHERE attribute = 'desserte_class') AS desserte_class,
       (SELECT label FROM modal WHERE attribute = 'niveau_equipement') AS niveau_equipement,
       nb_total_equipements, nb_sante, nb_commerces, nb_enseignement, nb_supermarche, pct_moins25, pct_25_64, pct_65plus
FROM w
