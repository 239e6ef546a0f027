-- Rows kept at each cleaning step per source file, with the median unit price of the cleaned rows.
-- needs:
WITH f AS (
    SELECT *, coalesce(nature_mutation = 'Vente' AND type_local IN ('Maison', 'Appartement'), FALSE) AS res,
           TRY_CAST(surface_reelle_bati AS DOUBLE) AS surface, TRY_CAST(valeur_fonciere AS DOUBLE) AS valeur
    FROM property_mutations
), w AS (
    SELECT *, res AND sum(CAST(res AS INTEGER)) OVER (PARTITION BY id_mutation) = 1 AS single,
           round(TRY_CAST(CAST(valeur / nullif(surface, 0) AS VARCHAR) AS DECIMAL(38, 18)), 2)::DOUBLE AS prix
    FROM f
), k AS (
    SELECT *, single AND coalesce(surface > 9 AND valeur > 0 AND prix BETWEEN 500 AND 20000, FALSE) AS kept FROM w
)
SELECT year, departement, count(*) AS raw_rows, count(*) FILTER (WHERE res) AS residential_rows,
       count(*) FILTER (WHERE single) AS single_dwelling_rows, count(*) FILTER (WHERE kept) AS cleaned_rows,
       count(*) FILTER (WHERE kept AND type_local = 'Appartement') AS flats,
       count(*) FILTER (WHERE kept AND type_local = 'Maison') AS houses,
       quantile_disc(prix, 0.5) FILTER (WHERE kept) AS prix_m2_median
FROM k GROUP BY year, departement
