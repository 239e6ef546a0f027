-- Market aggregates per rolled-up commune and sale year, exact integer arithmetic for the means.
-- needs: rolled_sales
SELECT code_commune, year, min(nom_commune) AS sales_nom, min(code_departement) AS code_departement,
       quantile_disc(prix_m2, 0.5) AS prix_m2_median,
       ((2 * sum(CAST(round(prix_m2 * 100) AS HUGEINT)) + count(*)) // (2 * count(*))) / 100.0 AS prix_m2_mean,
       round(CAST(CAST(quantile_disc(surface_reelle_bati, 0.5) AS VARCHAR) AS DECIMAL(38, 18)), 2)::DOUBLE AS surface_median,
       count(*) AS nb_transactions,
       sign(sum(CAST(round(longitude * 1e6) AS HUGEINT)))
           * ((2 * abs(sum(CAST(round(longitude * 1e6) AS HUGEINT))) + count(longitude)) // (2 * count(longitude))) / 1e6 AS longitude,
       sign(sum(CAST(round(latitude * 1e6) AS HUGEINT)))
           * ((2 * abs(sum(CAST(round(latitude * 1e6) AS HUGEINT))) + count(latitude)) // (2 * count(latitude))) / 1e6 AS latitude,
       min(date_mutation) AS period_start, max(date_mutation) AS period_end
FROM rolled_sales GROUP BY code_commune, year
