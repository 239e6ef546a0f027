-- Documents and observations per cube dataset and vintage.
-- needs:
WITH d AS (
    SELECT dataset, year, departement, communes IS NOT NULL AS hc, coalesce(len(observations), 0) AS n FROM census_cubes
    UNION ALL SELECT dataset, year, departement, communes IS NOT NULL, coalesce(len(observations), 0) FROM income_cubes
    UNION ALL SELECT dataset, year, departement, communes IS NOT NULL, coalesce(len(observations), 0) FROM amenity_cubes
)
SELECT dataset, year, count(*) AS n_documents, count(*) FILTER (WHERE n > 0) AS n_with_observations,
       count(*) FILTER (WHERE hc) AS n_with_communes, CAST(sum(n) AS BIGINT) AS n_observations,
       count(DISTINCT departement) AS n_departements
FROM d GROUP BY dataset, year
