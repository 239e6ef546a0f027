-- Sales files of 2021-2025 still to land for every registry department.
-- needs:
WITH req AS (
    SELECT 'dvf' AS dataset, y AS year, code_departement AS departement
    FROM (SELECT DISTINCT code_departement FROM commune_registry WHERE code_departement IS NOT NULL),
         (SELECT unnest([2021, 2022, 2023, 2024, 2025]) AS y)
), k AS (
    SELECT req.*, EXISTS (SELECT 1 FROM landed_files l WHERE l.dataset = 'dvf' AND l.year = req.year
                          AND l.departement = req.departement) AS landed
    FROM req
)
SELECT dataset, CAST(year AS INTEGER) AS year, departement, (SELECT count(*) FROM k) AS n_requested,
       (SELECT count(*) FROM k WHERE landed) AS n_landed, (SELECT count(*) FROM k WHERE landed) AS n_skipped
FROM k WHERE NOT landed
