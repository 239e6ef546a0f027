-- Price and affordability gap of each commune to the national headline.
-- needs: enriched_cities, national_headline
SELECT e.code_commune,
       CASE WHEN e.prix_m2_median IS NULL OR n.prix_m2_median IS NULL OR n.prix_m2_median = 0 THEN NULL
            ELSE CAST(((200 * (CAST(round(e.prix_m2_median * 100) AS HUGEINT) - CAST(round(n.prix_m2_median * 100) AS HUGEINT)) + CAST(round(n.prix_m2_median * 100) AS HUGEINT)) - (((200 * (CAST(round(e.prix_m2_median * 100) AS HUGEINT) - CAST(round(n.prix_m2_median * 100) AS HUGEINT)) + CAST(round(n.prix_m2_median * 100) AS HUGEINT)) % (2 * CAST(round(n.prix_m2_median * 100) AS HUGEINT))) + (2 * CAST(round(n.prix_m2_median * 100) AS HUGEINT))) % (2 * CAST(round(n.prix_m2_median * 100) AS HUGEINT))) // (2 * CAST(round(n.prix_m2_median * 100) AS HUGEINT)) AS BIGINT) END AS price_gap_pct,
       e.affordability_years - n.affordability_years AS affordability_gap_years
FROM enriched_cities e, national_headline n
