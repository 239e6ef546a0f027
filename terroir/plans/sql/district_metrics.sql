-- Gold district metrics: city metrics of each district on its own sales, census and income.
-- needs: cleaned_sales, latest_census, latest_income, region_names
WITH d AS (
    SELECT * FROM cleaned_sales
    WHERE starts_with(code_commune, '751') OR starts_with(code_commune, '6938') OR starts_with(code_commune, '132')
), m AS (
    SELECT code_commune AS code_arrondissement, year, min(nom_commune) AS sales_nom,
           min(code_departement) AS code_departement, quantile_disc(prix_m2, 0.5) AS prix_m2_median,
           ((2 * sum(CAST(round(prix_m2 * 100) AS HUGEINT)) + count(*)) // (2 * count(*))) / 100.0 AS prix_m2_mean,
           round(CAST(CAST(quantile_disc(surface_reelle_bati, 0.5) AS VARCHAR) AS DECIMAL(38, 18)), 2)::DOUBLE AS surface_median,
           count(*) AS nb_transactions,
           sign(sum(CAST(round(longitude * 1e6) AS HUGEINT)))
               * ((2 * abs(sum(CAST(round(longitude * 1e6) AS HUGEINT))) + count(longitude)) // (2 * count(longitude))) / 1e6 AS longitude,
           sign(sum(CAST(round(latitude * 1e6) AS HUGEINT)))
               * ((2 * abs(sum(CAST(round(latitude * 1e6) AS HUGEINT))) + count(latitude)) // (2 * count(latitude))) / 1e6 AS latitude,
           min(date_mutation) AS period_start, max(date_mutation) AS period_end
    FROM d GROUP BY 1, 2
), j AS (
    SELECT m.*, c.c.y AS insee_ref_year, c.c.nom AS census_nom, c.c.reg AS code_region, c.c.pop AS population,
           i.i.y AS revenu_ref_year, i.i.rev AS revenu_median,
           CASE WHEN i.i.rev > 0 THEN round(CAST(CAST(prix_m2_median * 70 / i.i.rev AS VARCHAR) AS DECIMAL(38, 18)), 1)::DOUBLE END AS affordability_years,
           CASE WHEN prix_m2_median > 0 THEN round(CAST(CAST(i.i.rev / prix_m2_median AS VARCHAR) AS DECIMAL(38, 18)), 1)::DOUBLE END AS m2_par_an
    FROM m LEFT JOIN latest_census c ON c.code_insee = m.code_arrondissement
           LEFT JOIN latest_income i ON i.code_insee = m.code_arrondissement
)
SELECT code_arrondissement, CAST(year AS SMALLINT) AS year, coalesce(census_nom, sales_nom) AS nom_arrondissement,
       CASE WHEN starts_with(code_arrondissement, '751') THEN '75056' WHEN starts_with(code_arrondissement, '6938') THEN '69123' ELSE '13055' END AS code_commune_parent,
       CASE WHEN starts_with(code_arrondissement, '751') THEN 'Paris' WHEN starts_with(code_arrondissement, '6938') THEN 'Lyon' ELSE 'Marseille' END AS nom_commune_parent,
       code_departement, r.region, CAST(population AS INTEGER) AS population, CAST(insee_ref_year AS SMALLINT) AS insee_ref_year,
       CASE WHEN population IS NULL THEN NULL WHEN population < 2000 THEN 'Village' WHEN population < 5000 THEN 'Bourg'
            WHEN population < 20000 THEN 'Petite ville' WHEN population < 100000 THEN 'Ville moyenne' ELSE 'Grande ville' END AS type_commune,
       revenu_median, CAST(revenu_ref_year AS SMALLINT) AS revenu_ref_year, affordability_years, m2_par_an,
       CASE WHEN affordability_years IS NULL THEN NULL WHEN affordability_years < 7 THEN 'Très abordable'
            WHEN affordability_years < 12 THEN 'Abordable' WHEN affordability_years < 18 THEN 'Tendu' ELSE 'Très tendu' END AS affordability_class,
       prix_m2_median, prix_m2_mean, surface_median, nb_transactions, longitude, latitude, period_start, period_end
FROM j LEFT JOIN region_names r USING (code_region)
