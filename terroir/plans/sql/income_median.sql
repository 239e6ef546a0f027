-- Median standard of living per commune or district and vintage.
-- needs:
WITH cells AS (
    SELECT year, lpad(regexp_replace(o.dimensions.GEO, '^.*(COM-|ARM-)', ''), 5, '0') AS code_insee,
           o.measures.OBS_VALUE_NIVEAU.value AS value
    FROM (SELECT year, unnest(observations) AS o FROM income_cubes)
    WHERE (o.dimensions.GEO LIKE '%COM-%' OR o.dimensions.GEO LIKE '%ARM-%')
      AND o.dimensions.FILOSOFI_MEASURE = 'MED_SL' AND o.dimensions.UNIT_MEASURE = 'EUR_YR'
      AND o.measures.OBS_VALUE_NIVEAU.value IS NOT NULL
), deps AS (
    SELECT year, lpad(c.code, 5, '0') AS code_insee, min(c.codeDepartement) AS code_departement
    FROM (SELECT year, unnest(communes) AS c FROM income_cubes) WHERE c.code IS NOT NULL GROUP BY 1, 2
)
SELECT cells.code_insee, deps.code_departement,
       round(CAST(CAST(value AS VARCHAR) AS DECIMAL(38, 18)), 2)::DOUBLE AS revenu_median, cells.year
FROM cells LEFT JOIN deps USING (year, code_insee)
