-- Top 200 communes by sales and top 1000 geolocated stations by traffic per department.
-- needs: enriched_cities, station_table
SELECT * FROM (
    SELECT 'commune' AS kind, code_departement AS departement,
           CAST(row_number() OVER (PARTITION BY code_departement ORDER BY nb_transactions DESC NULLS LAST, code_commune) AS INTEGER) AS rank,
           code_commune AS item_code, CAST(nb_transactions AS BIGINT) AS measure
    FROM enriched_cities WHERE code_departement IS NOT NULL
) WHERE rank <= 200
UNION ALL
SELECT * FROM (
    SELECT 'station' AS kind, left(code_commune, 2) AS departement,
           CAST(row_number() OVER (PARTITION BY left(code_commune, 2) ORDER BY frequentation DESC NULLS LAST, code_uic) AS INTEGER) AS rank,
           code_uic AS item_code, CAST(frequentation AS BIGINT) AS measure
    FROM station_table WHERE longitude IS NOT NULL AND latitude IS NOT NULL AND code_commune IS NOT NULL
) WHERE rank <= 1000
