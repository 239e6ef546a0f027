-- Total population per commune or district and vintage, joined to the referential.
-- needs: census_cells, referential
SELECT c.code_insee, r.nom_commune, r.code_departement, r.code_region,
       CAST(round(CAST(CAST(c.value AS VARCHAR) AS DECIMAL(38, 18)), 0) AS INTEGER) AS population, c.year
FROM census_cells c JOIN referential r USING (code_insee)
WHERE c.sex = '_T' AND c.age = '_T'
