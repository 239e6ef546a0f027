-- Medians and count per rolled-up commune and dwelling type, all years pooled.
-- needs: rolled_sales
SELECT code_commune, type_local, quantile_disc(prix_m2, 0.5) AS prix_m2_median,
       round(CAST(CAST(quantile_disc(surface_reelle_bati, 0.5) AS VARCHAR) AS DECIMAL(38, 18)), 2)::DOUBLE AS surface_median,
       count(*) AS nb_transactions
FROM rolled_sales GROUP BY code_commune, type_local
