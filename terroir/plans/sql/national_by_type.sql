-- Sales-weighted price and surface per dwelling type.
-- needs: price_by_type
SELECT type_local,
       round(sum(CAST(prix_m2_median AS DECIMAL(20, 2)) * nb_transactions) / nullif(sum(nb_transactions), 0), 1)::DOUBLE AS prix_m2_median,
       round(sum(CAST(surface_median AS DECIMAL(20, 2)) * nb_transactions) / nullif(sum(nb_transactions), 0), 1)::DOUBLE AS surface_median,
       CAST(sum(nb_transactions) AS BIGINT) AS nb_transactions
FROM price_by_type GROUP BY type_local
