-- Income Silver for the default vintage (2023).
-- needs: income_median
SELECT * FROM income_median WHERE year = 2023
