-- The twenty communes needing the fewest years of income for 70 m2 in their latest year.
-- needs: city_metrics
WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY code_commune ORDER BY year DESC) AS rn
        FROM city_metrics WHERE code_commune IS NOT NULL AND year IS NOT NULL
    ) WHERE rn = 1 AND affordability_years IS NOT NULL
)
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY affordability_years, code_commune) AS INTEGER) AS rank, code_commune,
           nom_commune, year, affordability_years, prix_m2_median, revenu_median, affordability_class FROM latest
) WHERE rank <= 20
