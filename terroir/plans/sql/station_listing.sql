-- First page (200) of geolocated stations by traffic descending, nulls last, then code.
-- needs: station_table
SELECT * FROM (
    SELECT row_number() OVER (ORDER BY frequentation DESC NULLS LAST, code_uic) AS position, code_uic, nom_gare,
           code_commune, segment_drg, frequentation, longitude, latitude
    FROM station_table WHERE longitude IS NOT NULL AND latitude IS NOT NULL
) WHERE position <= 200
