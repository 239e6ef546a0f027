-- Published stations: one row per primary code (codes are unique in the checked data), commune rolled up.
-- needs: station_primary
WITH t AS (
    SELECT code_uic_complet, CAST(coalesce(total_voyageurs_2024, total_voyageurs_2023, total_voyageurs_2022) AS INTEGER) AS frequentation,
           CAST(CASE WHEN total_voyageurs_2024 IS NOT NULL THEN 2024 WHEN total_voyageurs_2023 IS NOT NULL THEN 2023
                     WHEN total_voyageurs_2022 IS NOT NULL THEN 2022 END AS SMALLINT) AS frequentation_year
    FROM station_traffic
), j AS (
    SELECT s.*, t.frequentation, t.frequentation_year FROM station_primary s LEFT JOIN t ON s.code_uic = t.code_uic_complet
), one AS (
    SELECT code_uic, min({'n': nom_gare, 'c': code_commune, 's': segment_drg, 'lo': longitude, 'la': latitude,
                          'f': frequentation, 'fy': frequentation_year}) AS r
    FROM j GROUP BY code_uic
)
SELECT code_uic, r.n AS nom_gare,
       CASE WHEN starts_with(r.c, '751') THEN '75056' WHEN starts_with(r.c, '6938') THEN '69123'
            WHEN starts_with(r.c, '132') THEN '13055' ELSE r.c END AS code_commune,
       r.s AS segment_drg, r.f AS frequentation, r.fy AS frequentation_year, r.lo AS longitude, r.la AS latitude
FROM one
