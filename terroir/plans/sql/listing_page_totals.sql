-- Paging envelope of the unfiltered commune listing (page 1, size 50).
-- needs: enriched_cities
SELECT count(DISTINCT code_commune) AS total, 1 AS page, 50 AS size,
       CAST(ceil(count(DISTINCT code_commune) / 50) AS BIGINT) AS pages, CAST(0 AS BIGINT) AS offset
FROM enriched_cities
