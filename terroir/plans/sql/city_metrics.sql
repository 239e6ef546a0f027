-- Gold city metrics per commune and sale year.
-- needs: yearly_market, latest_census, latest_income, region_names
WITH j AS (
    SELECT m.*, c.c.y AS insee_ref_year, c.c.nom AS census_nom, c.c.reg AS code_region, c.c.pop AS population,
           i.i.y AS revenu_ref_year, i.i.rev AS revenu_median
    FROM yearly_market m
    LEFT JOIN latest_census c ON c.code_insee = m.code_commune
    LEFT JOIN latest_income i ON i.code_insee = m.code_commune
), a AS (
    SELECT *,
           CASE WHEN revenu_median > 0 THEN round(CAST(CAST(prix_m2_median * 70 / revenu_median AS VARCHAR) AS DECIMAL(38, 18)), 1)::DOUBLE END AS affordability_years,
           CASE WHEN prix_m2_median > 0 THEN round(CAST(CAST(revenu_median / prix_m2_median AS VARCHAR) AS DECIMAL(38, 18)), 1)::DOUBLE END AS m2_par_an
    FROM j
)
SELECT code_commune, CAST(year AS SMALLINT) AS year, coalesce(census_nom, sales_nom) AS nom_commune, code_departement,
       r.region, CAST(population AS INTEGER) AS population, CAST(insee_ref_year AS SMALLINT) AS insee_ref_year,
       CASE WHEN population IS NULL THEN NULL WHEN population < 2000 THEN 'Village' WHEN population < 5000 THEN 'Bourg'
            WHEN population < 20000 THEN 'Petite ville' WHEN population < 100000 THEN 'Ville moyenne' ELSE 'Grande ville' END AS type_commune,
       revenu_median, CAST(revenu_ref_year AS SMALLINT) AS revenu_ref_year, affordability_years, m2_par_an,
       CASE WHEN affordability_years IS NULL THEN NULL WHEN affordability_years < 7 THEN 'Très abordable'
            WHEN affordability_years < 12 THEN 'Abordable' WHEN affordability_years < 18 THEN 'Tendu' ELSE 'Très tendu' END AS affordability_class,
       prix_m2_median, prix_m2_mean, surface_median, nb_transactions, longitude, latitude, period_start, period_end
FROM a LEFT JOIN region_names r USING (code_region)
