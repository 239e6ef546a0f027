-- Station records with primary code, trimmed segment, padded commune and flat position.
-- needs:
SELECT trim(split_part(codes_uic, ';', 1)) AS code_uic, nom AS nom_gare, lpad(codeinsee, 5, '0') AS code_commune,
       trim(split_part(segment_drg, ';', 1)) AS segment_drg,
       position_geographique.lon AS longitude, position_geographique.lat AS latitude
FROM station_records
WHERE codes_uic IS NOT NULL AND trim(split_part(codes_uic, ';', 1)) <> ''
