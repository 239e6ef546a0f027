-- Median unit price and count per rolled-up commune, year and month.
-- needs: rolled_sales
SELECT code_commune, CAST(year AS SMALLINT) AS year, CAST(month AS SMALLINT) AS month,
       quantile_disc(prix_m2, 0.5) AS prix_m2_median, count(*) AS nb_transactions
FROM rolled_sales GROUP BY code_commune, year, month
