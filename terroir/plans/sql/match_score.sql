-- Sub-scores, weighted score and reachable surface for the default profile (weights 60/50/40/30, no budget).
-- needs: enriched_cities
WITH s AS (
    SELECT code_commune, prix_m2_median, code_departement, desserte_class, niveau_equipement, distance_gare_km,
           CASE WHEN prix_m2_median IS NULL THEN NULL
                ELSE CASE affordability_class WHEN 'Très abordable' THEN 1.0::DOUBLE WHEN 'Abordable' THEN 0.8::DOUBLE WHEN 'Tendu' THEN 0.45::DOUBLE
                     WHEN 'Très tendu' THEN 0.15::DOUBLE END END AS budget_score,
           CASE WHEN desserte_class IS NULL THEN NULL
                ELSE greatest(0.0, least(1.0, CASE desserte_class WHEN 'Hub majeur' THEN 1.0::DOUBLE WHEN 'Bien desservie' THEN 0.8::DOUBLE
                     WHEN 'Desservie' THEN 0.55::DOUBLE ELSE 0.1::DOUBLE END
                     - CASE WHEN distance_gare_km > 2 THEN least(0.4, (distance_gare_km - 2) * 0.05) ELSE 0.0 END)) END AS transport_score,
           CASE niveau_equipement WHEN 'Très équipée' THEN 1.0::DOUBLE WHEN 'Bien équipée' THEN 0.75::DOUBLE WHEN 'Équipée' THEN 0.5::DOUBLE
                WHEN 'Sous-équipée' THEN 0.2::DOUBLE END AS services_score,
           CASE WHEN pct_moins25 IS NULL AND pct_25_64 IS NULL THEN NULL
                ELSE greatest(0.0, least(1.0, (coalesce(pct_25_64, 0) + coalesce(pct_moins25, 0) - 50) / 35)) END AS youth_score
    FROM enriched_cities
), acc AS (
    SELECT *,
           coalesce(60 * budget_score, 0) + coalesce(50 * transport_score, 0) + coalesce(40 * services_score, 0)
               + coalesce(30 * youth_score, 0) AS acc,
           CASE WHEN budget_score IS NULL THEN 0 ELSE 60 END + CASE WHEN transport_score IS NULL THEN 0 ELSE 50 END
               + CASE WHEN services_score IS NULL THEN 0 ELSE 40 END + CASE WHEN youth_score IS NULL THEN 0 ELSE 30 END AS wsum
    FROM s
)
SELECT code_commune, code_departement, prix_m2_median, budget_score, transport_score, services_score, youth_score,
       CASE WHEN wsum = 0 THEN 0 ELSE CAST(floor(acc / wsum * 100 + 0.5) AS BIGINT) END AS score,
       CAST(NULL AS BIGINT) AS reachable_surface, TRUE AS passes
FROM acc
