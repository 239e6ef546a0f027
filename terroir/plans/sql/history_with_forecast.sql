-- Yearly history then forecast years; the newest priced year bridges to the forecast.
-- needs: city_metrics, price_forecast
WITH h AS (
    SELECT code_commune, CAST(year AS INTEGER) AS year, prix_m2_median AS prix, nb_transactions AS transactions
    FROM city_metrics WHERE year IS NOT NULL AND (prix_m2_median IS NOT NULL OR nb_transactions IS NOT NULL)
), b AS (SELECT code_commune, max(year) AS bridge FROM h WHERE prix IS NOT NULL GROUP BY 1),
f AS (SELECT DISTINCT code_commune, true AS found FROM price_forecast)
SELECT h.code_commune, h.year, h.prix, h.transactions,
       CASE WHEN f.found AND h.year = b.bridge THEN h.prix END AS forecast
FROM h LEFT JOIN b ON h.code_commune IS NOT DISTINCT FROM b.code_commune
LEFT JOIN f ON h.code_commune IS NOT DISTINCT FROM f.code_commune
UNION ALL
SELECT code_commune, year, NULL, NULL, CAST(forecast AS DOUBLE) FROM price_forecast
