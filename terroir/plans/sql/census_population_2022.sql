-- Census population Silver for the default vintage (2022).
-- needs: census_population
SELECT * FROM census_population WHERE year = 2022
