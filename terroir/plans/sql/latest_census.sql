-- Latest census row per code.
-- needs: census_population
SELECT code_insee, arg_max({'y': year, 'nom': nom_commune, 'reg': code_region, 'pop': population}, year) AS c
FROM census_population GROUP BY code_insee
