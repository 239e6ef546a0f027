-- Commune/district level census observations of every vintage.
-- needs:
SELECT year, lpad(regexp_replace(o.dimensions.GEO, '^.*(COM-|ARM-)', ''), 5, '0') AS code_insee,
       o.dimensions.SEX AS sex, o.dimensions.AGE AS age, o.measures.OBS_VALUE_NIVEAU.value AS value
FROM (SELECT year, unnest(observations) AS o FROM census_cubes)
WHERE o.dimensions.GEO LIKE '%COM-%' OR o.dimensions.GEO LIKE '%ARM-%'
