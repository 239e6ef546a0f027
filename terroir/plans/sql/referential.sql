-- Commune referential from the registry: one row per padded code, smallest (name, department, region).
-- needs:
SELECT code_insee, e.nom AS nom_commune, e.dep AS code_departement, e.reg AS code_region
FROM (
    SELECT lpad(code, 5, '0') AS code_insee, min({'nom': nom, 'dep': code_departement, 'reg': code_region}) AS e
    FROM commune_registry WHERE code IS NOT NULL GROUP BY 1
)
