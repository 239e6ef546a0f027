-- Sales-weighted national yearly series (weights of null values stay in the denominator).
-- needs: city_metrics
SELECT CAST(year AS SMALLINT) AS year,
       round(sum(CAST(prix_m2_median AS DECIMAL(20, 2)) * nb_transactions) / nullif(sum(nb_transactions), 0), 1)::DOUBLE AS prix_m2_median,
       round(sum(CAST(prix_m2_mean AS DECIMAL(20, 2)) * nb_transactions) / nullif(sum(nb_transactions), 0), 1)::DOUBLE AS prix_m2_mean,
       round(sum(CAST(surface_median AS DECIMAL(20, 2)) * nb_transactions) / nullif(sum(nb_transactions), 0), 1)::DOUBLE AS surface_median,
       CAST(sum(nb_transactions) AS BIGINT) AS nb_transactions
FROM city_metrics WHERE year IS NOT NULL GROUP BY year
