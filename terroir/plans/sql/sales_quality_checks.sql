-- The seven shipped rules of the cleaned sales table (volume minimum 1000).
-- needs: cleaned_sales
WITH m AS (
    SELECT count(*) AS n,
           greatest(count(*) FILTER (WHERE code_commune IS NULL), count(*) FILTER (WHERE date_mutation IS NULL),
                    count(*) FILTER (WHERE type_local IS NULL), count(*) FILTER (WHERE surface_reelle_bati IS NULL),
                    count(*) FILTER (WHERE valeur_fonciere IS NULL), count(*) FILTER (WHERE prix_m2 IS NULL)) AS c,
           count(*) FILTER (WHERE code_commune IS NULL) AS no_code, count(*) FILTER (WHERE date_mutation IS NULL) AS no_date,
           count(*) FILTER (WHERE prix_m2 IS NULL OR prix_m2 < 500 OR prix_m2 > 20000) AS r,
           count(*) FILTER (WHERE surface_reelle_bati IS NULL OR surface_reelle_bati < 9) AS s,
           count(*) FILTER (WHERE code_commune IS NULL OR NOT regexp_matches(code_commune, '^(2[AB][0-9]{3}|[0-9]{5})$')) AS x,
           count(*) FILTER (WHERE type_local IS NULL OR type_local NOT IN ('Maison', 'Appartement')) AS t,
           count(*) - count(DISTINCT id_mutation) AS u
    FROM cleaned_sales
), p AS (
    -- the first column with the most nulls; after the residential filter and the price band only code and date can be null
    SELECT CASE WHEN no_code >= no_date THEN 'code_commune' ELSE 'date_mutation' END AS emptiest,
           n, CASE WHEN n = 0 THEN 0 ELSE round_even(100.0 * c / n, 4) END AS c, CASE WHEN n = 0 THEN 0 ELSE round_even(100.0 * r / n, 4) END AS r,
           CASE WHEN n = 0 THEN 0 ELSE round_even(100.0 * s / n, 4) END AS s, CASE WHEN n = 0 THEN 0 ELSE round_even(100.0 * x / n, 4) END AS x,
           CASE WHEN n = 0 THEN 0 ELSE round_even(100.0 * t / n, 4) END AS t, CASE WHEN n = 0 THEN 0 ELSE round_even(100.0 * u / n, 4) END AS u
    FROM m
), rules AS (
    SELECT 1 AS rule_order, 'not_empty' AS name, 'volume' AS type, 'critical' AS severity, CAST(n AS DOUBLE) AS observed, 1000.0 AS threshold FROM p
    UNION ALL SELECT 2, 'core_columns_complete', 'completeness', 'critical', c, 0.0 FROM p
    UNION ALL SELECT 3, 'prix_m2_in_range', 'range', 'critical', r, 0.0 FROM p
    UNION ALL SELECT 4, 'surface_positive', 'range', 'critical', s, 0.0 FROM p
    UNION ALL SELECT 5, 'code_commune_format', 'regex', 'critical', x, 0.0 FROM p
    UNION ALL SELECT 6, 'type_local_allowed', 'set', 'critical', t, 0.0 FROM p
    UNION ALL SELECT 7, 'mutation_unique', 'uniqueness', 'warning', u, 1.0 FROM p
)
SELECT rule_order, name, type, severity,
       CASE WHEN type = 'volume' THEN observed >= threshold ELSE observed <= threshold END AS passed,
       observed, threshold,
       CASE WHEN type = 'completeness' THEN (SELECT emptiest FROM p) ELSE observed::DOUBLE || ' vs ' || threshold::DOUBLE END AS detail,
       CASE WHEN (CASE WHEN type = 'volume' THEN observed >= threshold ELSE observed <= threshold END) THEN 'PASS'
            WHEN severity = 'critical' THEN 'FAIL' ELSE 'WARN' END AS status
FROM rules
