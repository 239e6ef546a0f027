-- Type-ahead for 'lyon': first eight communes whose lower-cased name contains it, by price then code.
-- needs: enriched_cities
SELECT * FROM (
    SELECT row_number() OVER (ORDER BY prix_m2_median DESC NULLS LAST, code_commune) AS position, code_commune,
           nom_commune, code_departement, prix_m2_median
    FROM enriched_cities WHERE lower(nom_commune) LIKE '%lyon%'
) WHERE position <= 8
