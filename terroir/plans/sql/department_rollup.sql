-- Per department over the default-profile ranking: means, rounded mean score, modal classes, best commune.
-- needs: ranked_communes, enriched_cities
WITH r AS (
    SELECT r.rank, r.score, e.* FROM ranked_communes r JOIN enriched_cities e USING (code_commune)
    WHERE e.code_departement IS NOT NULL AND e.code_departement <> ''
), base AS (
    SELECT code_departement, avg(prix_m2_median) AS prix_m2_median, avg(pct_moins25) AS pct_moins25,
           avg(pct_25_64) AS pct_25_64,
           CAST((2 * sum(score) + count(score)) // (2 * count(score)) AS BIGINT) AS score,
           arg_min(code_commune, rank) AS best_commune
    FROM r GROUP BY 1
), m1 AS (
    SELECT code_departement, arg_max(affordability_class, (n, -first)) AS affordability_class FROM (
        SELECT code_departement, affordability_class, count(*) AS n, min(rank) AS first FROM r
        WHERE affordability_class IS NOT NULL GROUP BY 1, 2) GROUP BY 1
), m2 AS (
    SELECT code_departement, arg_max(desserte_class, (n, -first)) AS desserte_class FROM (
        SELECT code_departement, desserte_class, count(*) AS n, min(rank) AS first FROM r
        WHERE desserte_class IS NOT NULL GROUP BY 1, 2) GROUP BY 1
), m3 AS (
    SELECT code_departement, arg_max(niveau_equipement, (n, -first)) AS niveau_equipement FROM (
        SELECT code_departement, niveau_equipement, count(*) AS n, min(rank) AS first FROM r
        WHERE niveau_equipement IS NOT NULL GROUP BY 1, 2) GROUP BY 1
)
SELECT code_departement, code_departement AS nom, prix_m2_median, pct_moins25, pct_25_64, score, affordability_class,
       desserte_class, niveau_equipement, best_commune, TRUE AS passes
FROM base LEFT JOIN m1 USING (code_departement) LEFT JOIN m2 USING (code_departement) LEFT JOIN m3 USING (code_departement)
