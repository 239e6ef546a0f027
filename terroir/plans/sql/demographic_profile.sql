-- Age structure and share of women per commune and census year, districts excluded.
-- needs: age_sex_cells
WITH g AS (
    SELECT code_insee, year,
           sum(population) FILTER (WHERE sex = '_T') AS total,
           sum(population) FILTER (WHERE sex = '_T' AND age_band IN ('Y_LT15', 'Y15T24')) AS u25,
           sum(population) FILTER (WHERE sex = '_T' AND age_band IN ('Y25T39', 'Y40T54', 'Y55T64')) AS mid,
           sum(population) FILTER (WHERE sex = '_T' AND age_band IN ('Y65T79', 'Y_GE80')) AS o65,
           sum(population) FILTER (WHERE sex = 'F') AS women
    FROM age_sex_cells
    WHERE NOT (starts_with(code_insee, '751') OR starts_with(code_insee, '6938') OR starts_with(code_insee, '132'))
    GROUP BY 1, 2
)
SELECT code_insee AS code_commune, CAST(year AS SMALLINT) AS year, CAST(total AS INTEGER) AS population_total,
       round(CAST(CAST(100.0 * coalesce(u25, 0) / total AS VARCHAR) AS DECIMAL(38, 18)), 2)::DOUBLE AS pct_moins25,
       round(CAST(CAST(100.0 * coalesce(mid, 0) / total AS VARCHAR) AS DECIMAL(38, 18)), 2)::DOUBLE AS pct_25_64,
       round(CAST(CAST(100.0 * coalesce(o65, 0) / total AS VARCHAR) AS DECIMAL(38, 18)), 2)::DOUBLE AS pct_65plus,
       round(CAST(CAST(100.0 * coalesce(women, 0) / total AS VARCHAR) AS DECIMAL(38, 18)), 2)::DOUBLE AS part_femmes
FROM g WHERE total > 0
