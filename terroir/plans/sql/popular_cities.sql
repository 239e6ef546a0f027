-- The four communes with the most sales in their latest year.
-- needs: enriched_cities
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY nb_transactions DESC NULLS LAST, code_commune) AS INTEGER) AS rank,
           code_commune, nom_commune, nb_transactions FROM enriched_cities
) WHERE rank <= 4
