-- Facility counts per commune or district and leaf type, every vintage.
-- needs:
SELECT lpad(regexp_replace(o.dimensions.GEO, '^.*(COM-|ARM-)', ''), 5, '0') AS code_insee,
       o.dimensions.FACILITY_DOM AS facility_dom, o.dimensions.FACILITY_TYPE AS facility_type,
       CAST(round(CAST(CAST(o.measures.OBS_VALUE_NIVEAU.value AS VARCHAR) AS DECIMAL(38, 18)), 0) AS INTEGER) AS nb,
       year
FROM (SELECT year, unnest(observations) AS o FROM amenity_cubes)
WHERE (o.dimensions.GEO LIKE '%COM-%' OR o.dimensions.GEO LIKE '%ARM-%')
  AND o.dimensions.FACILITY_DOM IN ('A', 'B', 'C', 'D', 'E', 'F', 'G')
  AND regexp_matches(o.dimensions.FACILITY_TYPE, '^[A-G][0-9]')
  AND o.measures.OBS_VALUE_NIVEAU.value IS NOT NULL
