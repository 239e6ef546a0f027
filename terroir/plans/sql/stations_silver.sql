-- Cleaned stations: one row per primary code (smallest joined combination), traffic year as small int.
-- needs: station_primary
WITH t AS (
    SELECT code_uic_complet, CAST(coalesce(total_voyageurs_2024, total_voyageurs_2023, total_voyageurs_2022) AS INTEGER) AS frequentation,
           CAST(CASE WHEN total_voyageurs_2024 IS NOT NULL THEN 2024 WHEN total_voyageurs_2023 IS NOT NULL THEN 2023
                     WHEN total_voyageurs_2022 IS NOT NULL THEN 2022 END AS SMALLINT) AS frequentation_year
    FROM station_traffic
), one AS (
    SELECT code_uic, min({'n': nom_gare, 'c': code_commune, 's': segment_drg, 'lo': longitude, 'la': latitude,
                          'f': t.frequentation, 'fy': t.frequentation_year}) AS r
    FROM station_primary s LEFT JOIN t ON s.code_uic = t.code_uic_complet GROUP BY code_uic
)
SELECT code_uic, r.n AS nom_gare, r.c AS code_commune, r.s AS segment_drg, r.lo AS longitude, r.la AS latitude,
       r.f AS frequentation, r.fy AS frequentation_year
FROM one
