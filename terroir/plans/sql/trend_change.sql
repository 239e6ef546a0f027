-- Change from first to last of each commune's last twelve priced months.
-- needs: monthly_trend
WITH r AS (
    SELECT *, row_number() OVER (PARTITION BY code_commune ORDER BY year DESC, month DESC) AS rn
    FROM monthly_trend WHERE year IS NOT NULL AND month IS NOT NULL AND prix_m2_median IS NOT NULL
), e AS (
    SELECT code_commune, arg_min(prix_m2_median, rn * -1) AS first, arg_min(prix_m2_median, rn) AS last, count(*) AS months
    FROM r WHERE rn <= 12 GROUP BY code_commune
)
SELECT code_commune, CAST(((200 * (CAST(round(last * 100) AS HUGEINT) - CAST(round(first * 100) AS HUGEINT)) + CAST(round(first * 100) AS HUGEINT)) - (((200 * (CAST(round(last * 100) AS HUGEINT) - CAST(round(first * 100) AS HUGEINT)) + CAST(round(first * 100) AS HUGEINT)) % (2 * CAST(round(first * 100) AS HUGEINT))) + (2 * CAST(round(first * 100) AS HUGEINT))) % (2 * CAST(round(first * 100) AS HUGEINT))) // (2 * CAST(round(first * 100) AS HUGEINT)) AS BIGINT) AS pct, CAST(months AS INTEGER) AS months
FROM e WHERE months >= 2 AND first <> 0
