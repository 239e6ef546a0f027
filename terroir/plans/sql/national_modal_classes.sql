-- Label carrying the most sales nationally for each class attribute (null when no label).
-- needs: enriched_cities
WITH l AS (
    SELECT 'affordability_class' AS attribute, affordability_class AS label, nb_transactions FROM enriched_cities
    UNION ALL SELECT 'desserte_class', desserte_class, nb_transactions FROM enriched_cities
    UNION ALL SELECT 'niveau_equipement', niveau_equipement, nb_transactions FROM enriched_cities
), s AS (
    SELECT attribute, label, CAST(sum(nb_transactions) AS BIGINT) AS n FROM l WHERE label IS NOT NULL GROUP BY 1, 2
), b AS (SELECT attribute, arg_max(label, (n, label)) AS label, max(n) AS n_transactions FROM s GROUP BY 1)
SELECT a.attribute, b.label, b.n_transactions
FROM (VALUES ('affordability_class'), ('desserte_class'), ('niveau_equipement')) AS a(attribute)
LEFT JOIN b USING (attribute)
