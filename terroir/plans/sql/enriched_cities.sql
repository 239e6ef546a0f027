-- One enriched row per commune: latest market year with rail access, amenities and latest age profile.
-- needs: city_metrics, commune_transport, commune_equipment, demographic_profile
WITH latest AS (
    SELECT * EXCLUDE (period_start, period_end, rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY code_commune ORDER BY year DESC) AS rn
        FROM city_metrics WHERE code_commune IS NOT NULL AND year IS NOT NULL
    ) WHERE rn = 1
), ages AS (
    SELECT code_commune, pct_moins25, pct_25_64, pct_65plus FROM (
        SELECT *, row_number() OVER (PARTITION BY code_commune ORDER BY year DESC) AS rn FROM demographic_profile
    ) WHERE rn = 1
)
SELECT l.*, t.nb_gares, t.distance_gare_km, t.gare_proche_nom, t.desserte_class,
       e.niveau_equipement, e.nb_total AS nb_total_equipements, e.nb_sante, e.nb_commerces, e.nb_enseignement,
       e.nb_supermarche, a.pct_moins25, a.pct_25_64, a.pct_65plus
FROM latest l
LEFT JOIN commune_transport t USING (code_commune)
LEFT JOIN commune_equipment e USING (code_commune)
LEFT JOIN ages a USING (code_commune)
