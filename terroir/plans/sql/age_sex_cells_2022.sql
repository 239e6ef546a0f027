-- Age and sex cells for the default census vintage (2022).
-- needs: age_sex_cells
SELECT * FROM age_sex_cells WHERE year = 2022
