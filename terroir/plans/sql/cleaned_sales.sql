-- Cleaned sales: one priced residential dwelling per sale.
-- needs:
WITH residential AS (
    SELECT * FROM property_mutations
    WHERE nature_mutation = 'Vente' AND type_local IN ('Maison', 'Appartement')
), single AS (
    SELECT * FROM residential
    WHERE id_mutation IN (SELECT id_mutation FROM residential GROUP BY id_mutation HAVING count(*) = 1)
), parsed AS (
    SELECT id_mutation, date_mutation, code_commune, code_departement, nom_commune, type_local,
           TRY_CAST(surface_reelle_bati AS DOUBLE) AS surface,
           TRY_CAST(valeur_fonciere AS DOUBLE) AS valeur,
           TRY_CAST(longitude AS DOUBLE) AS lon,
           TRY_CAST(latitude AS DOUBLE) AS lat,
           CAST(trunc(TRY_CAST(nombre_pieces_principales AS DOUBLE)) AS INTEGER) AS rooms
    FROM single
), priced AS (
    SELECT *, round(CAST(CAST(valeur / surface AS VARCHAR) AS DECIMAL(38, 18)), 2)::DOUBLE AS prix
    FROM parsed WHERE surface > 9 AND valeur > 0
)
SELECT id_mutation,
       CAST(try_strptime(date_mutation, '%Y-%m-%d') AS DATE) AS date_mutation,
       CAST(year(CAST(try_strptime(date_mutation, '%Y-%m-%d') AS DATE)) AS INTEGER) AS year,
       CAST(month(CAST(try_strptime(date_mutation, '%Y-%m-%d') AS DATE)) AS INTEGER) AS month,
       lpad(code_commune, 5, '0') AS code_commune, code_departement, nom_commune, type_local,
       surface AS surface_reelle_bati, rooms AS nombre_pieces_principales, valeur AS valeur_fonciere,
       prix AS prix_m2, lon AS longitude, lat AS latitude
FROM priced WHERE prix BETWEEN 500 AND 20000
