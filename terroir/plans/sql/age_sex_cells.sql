-- Population per commune, sex and disjoint age band, every vintage.
-- needs: census_cells
SELECT code_insee, sex, age AS age_band,
       CAST(round(CAST(CAST(value AS VARCHAR) AS DECIMAL(38, 18)), 0) AS INTEGER) AS population, year
FROM census_cells
WHERE sex IN ('F', 'M', '_T') AND age IN ('Y_LT15', 'Y15T24', 'Y25T39', 'Y40T54', 'Y55T64', 'Y65T79', 'Y_GE80')
