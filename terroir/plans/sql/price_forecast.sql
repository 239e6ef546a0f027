-- Three-year least-squares forecast of yearly median prices, exact on integers (years, cents).
-- needs: city_metrics
WITH p AS (
    SELECT code_commune, CAST(year - 2000 AS HUGEINT) AS x, CAST(round(prix_m2_median * 100) AS HUGEINT) AS y
    FROM city_metrics WHERE year IS NOT NULL AND prix_m2_median IS NOT NULL
), f AS (
    SELECT code_commune, CAST(count(*) AS HUGEINT) AS n, sum(x) AS sx, sum(y) AS sy, sum(x * x) AS sxx, sum(x * y) AS sxy,
           max(x) AS last_x
    FROM p GROUP BY code_commune HAVING count(*) >= 3 AND count(DISTINCT x) >= 2
), g AS (
    SELECT *, n * sxx - sx * sx AS d, h FROM f, (SELECT unnest([1, 2, 3]) AS h)
)
SELECT code_commune, CAST(last_x + h + 2000 AS INTEGER) AS year,
       CAST(greatest(0, ((2 * (sy * d + (n * sxy - sx * sy) * (n * (last_x + h) - sx)) + n * d * 100) - (((2 * (sy * d + (n * sxy - sx * sy) * (n * (last_x + h) - sx)) + n * d * 100) % (2 * n * d * 100)) + (2 * n * d * 100)) % (2 * n * d * 100)) // (2 * n * d * 100)) AS BIGINT) AS forecast
FROM g
