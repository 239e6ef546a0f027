-- Affordability and size classes of every city metrics row.
-- needs: city_metrics
SELECT code_commune, year, affordability_years, m2_par_an, affordability_class, type_commune FROM city_metrics
