-- First page (50) of per-type prices by commune and type.
-- needs: price_by_type
SELECT * FROM (
    SELECT row_number() OVER (ORDER BY code_commune NULLS LAST, type_local NULLS LAST) AS position, code_commune, type_local,
           prix_m2_median, surface_median, nb_transactions
    FROM price_by_type
) WHERE position <= 50
