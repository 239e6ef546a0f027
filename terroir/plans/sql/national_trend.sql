-- Sales-weighted mean of commune monthly medians per year and month.
-- needs: monthly_trend
SELECT year, month,
       round(sum(CAST(prix_m2_median AS DECIMAL(20, 2)) * nb_transactions) / nullif(sum(nb_transactions), 0), 1)::DOUBLE AS prix_m2_median,
       CAST(sum(nb_transactions) AS BIGINT) AS nb_transactions
FROM monthly_trend GROUP BY year, month
