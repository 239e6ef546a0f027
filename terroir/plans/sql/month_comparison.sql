-- Twelve months per commune: latest year against the previous year present.
-- needs: monthly_trend
WITH y AS (
    SELECT code_commune, max(year) AS current_year FROM monthly_trend WHERE year IS NOT NULL GROUP BY 1
), p AS (
    SELECT t.code_commune, max(t.year) AS previous_year FROM monthly_trend t JOIN y ON t.code_commune IS NOT DISTINCT FROM y.code_commune
    WHERE t.year < y.current_year GROUP BY 1
), c AS (
    SELECT DISTINCT t.code_commune, y.current_year, p.previous_year
    FROM monthly_trend t LEFT JOIN y ON t.code_commune IS NOT DISTINCT FROM y.code_commune
    LEFT JOIN p ON t.code_commune IS NOT DISTINCT FROM p.code_commune
)
SELECT c.code_commune, CAST(m AS INTEGER) AS month, CAST(c.current_year AS SMALLINT) AS current_year,
       CAST(c.previous_year AS SMALLINT) AS previous_year, cur.prix_m2_median AS current, prv.prix_m2_median AS previous
FROM c, (SELECT unnest(range(1, 13)) AS m)
LEFT JOIN monthly_trend cur ON cur.code_commune IS NOT DISTINCT FROM c.code_commune AND cur.year = c.current_year AND cur.month = m
LEFT JOIN monthly_trend prv ON prv.code_commune IS NOT DISTINCT FROM c.code_commune AND prv.year = c.previous_year AND prv.month = m
