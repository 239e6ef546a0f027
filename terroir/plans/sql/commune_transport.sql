-- Rail access per commune; the nearest station is found by exhaustive search over every station.
-- needs: station_table, rolled_sales
WITH served AS (
    SELECT code_commune, count(*) AS nb_gares, CAST(sum(frequentation) AS BIGINT) AS frequentation_totale,
           CAST(max(frequentation_year) AS SMALLINT) AS frequentation_year, min(segment_drg) AS best_segment_drg
    FROM station_table WHERE code_commune IS NOT NULL GROUP BY 1
), centroids AS (
    SELECT code_commune, avg(longitude) AS clon, avg(latitude) AS clat
    FROM rolled_sales WHERE longitude IS NOT NULL AND latitude IS NOT NULL GROUP BY 1
), unserved AS (
    SELECT * FROM centroids c WHERE NOT EXISTS (SELECT 1 FROM served s WHERE s.code_commune = c.code_commune)
), geo AS (
    SELECT code_uic, nom_gare, latitude, longitude FROM station_table WHERE latitude IS NOT NULL AND longitude IS NOT NULL
), pairs AS (
    SELECT u.code_commune, g.code_uic, g.nom_gare,
           2 * 6371.0 * asin(sqrt(pow(sin((radians(g.latitude) - radians(u.clat)) / 2), 2)
               + cos(radians(u.clat)) * cos(radians(g.latitude)) * pow(sin((radians(g.longitude) - radians(u.clon)) / 2), 2))) AS d
    FROM unserved u, geo g
), best AS (
    SELECT code_commune, arg_min({'d': d, 'u': code_uic, 'n': nom_gare}, (d, code_uic)) AS b FROM pairs GROUP BY code_commune
)
SELECT code_commune, nb_gares, frequentation_totale, frequentation_year, best_segment_drg,
       CASE best_segment_drg WHEN 'A' THEN 'Hub majeur' WHEN 'B' THEN 'Bien desservie' ELSE 'Desservie' END AS desserte_class,
       0.0 AS distance_gare_km, NULL AS gare_proche_uic, NULL AS gare_proche_nom
FROM served
UNION ALL
SELECT u.code_commune, 0, NULL, NULL, NULL, 'Non desservie',
       CASE WHEN b.b.d <= 150 THEN round(CAST(CAST(b.b.d AS VARCHAR) AS DECIMAL(38, 18)), 2)::DOUBLE END,
       CASE WHEN b.b.d <= 150 THEN b.b.u END, CASE WHEN b.b.d <= 150 THEN b.b.n END
FROM unserved u JOIN best b ON b.code_commune IS NOT DISTINCT FROM u.code_commune
