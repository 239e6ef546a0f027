-- Unrounded change between each commune's last two priced months.
-- needs: monthly_trend
WITH r AS (
    SELECT *, row_number() OVER (PARTITION BY code_commune ORDER BY year DESC, month DESC) AS rn
    FROM monthly_trend WHERE year IS NOT NULL AND month IS NOT NULL AND prix_m2_median IS NOT NULL
), p AS (
    SELECT code_commune, max(prix_m2_median) FILTER (WHERE rn = 1) AS last, max(prix_m2_median) FILTER (WHERE rn = 2) AS prev,
           count(*) AS n
    FROM r WHERE rn <= 2 GROUP BY code_commune
)
SELECT c.code_commune, CASE WHEN p.n >= 2 AND p.prev <> 0 THEN (p.last - p.prev) / p.prev * 100 END AS delta_pct
FROM (SELECT DISTINCT code_commune FROM monthly_trend) c LEFT JOIN p ON p.code_commune IS NOT DISTINCT FROM c.code_commune
