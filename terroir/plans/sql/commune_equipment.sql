-- Amenity counts per rolled-up commune over every vintage, with the equipment level.
-- needs: facility_counts
WITH f AS (
    SELECT * REPLACE (CASE WHEN starts_with(code_insee, '751') THEN '75056' WHEN starts_with(code_insee, '6938') THEN '69123'
                           WHEN starts_with(code_insee, '132') THEN '13055' ELSE code_insee END AS code_insee)
    FROM facility_counts
), g AS (
    SELECT code_insee AS code_commune, CAST(max(year) AS SMALLINT) AS year,
           CAST(coalesce(sum(nb) FILTER (WHERE facility_dom = 'A'), 0) AS INTEGER) AS nb_services,
           CAST(coalesce(sum(nb) FILTER (WHERE facility_dom = 'B'), 0) AS INTEGER) AS nb_commerces,
           CAST(coalesce(sum(nb) FILTER (WHERE facility_dom = 'C'), 0) AS INTEGER) AS nb_enseignement,
           CAST(coalesce(sum(nb) FILTER (WHERE facility_dom = 'D'), 0) AS INTEGER) AS nb_sante,
           CAST(coalesce(sum(nb) FILTER (WHERE facility_dom = 'E'), 0) AS INTEGER) AS nb_transport,
           CAST(coalesce(sum(nb) FILTER (WHERE facility_dom = 'F'), 0) AS INTEGER) AS nb_sport_culture,
           CAST(coalesce(sum(nb) FILTER (WHERE facility_dom = 'G'), 0) AS INTEGER) AS nb_tourisme,
           CAST(coalesce(sum(nb), 0) AS INTEGER) AS nb_total,
           CAST(coalesce(sum(nb) FILTER (WHERE facility_type = 'D265'), 0) AS INTEGER) AS nb_medecin,
           CAST(coalesce(sum(nb) FILTER (WHERE facility_type = 'D307'), 0) AS INTEGER) AS nb_pharmacie,
           CAST(coalesce(sum(nb) FILTER (WHERE facility_type IN ('C107', 'C108', 'C109')), 0) AS INTEGER) AS nb_ecole,
           CAST(coalesce(sum(nb) FILTER (WHERE facility_type IN ('B104', 'B105')), 0) AS INTEGER) AS nb_supermarche,
           CAST(coalesce(sum(nb) FILTER (WHERE facility_type = 'B207'), 0) AS INTEGER) AS nb_boulangerie
    FROM f GROUP BY code_insee
)
SELECT *, CASE (nb_medecin > 0)::INT + (nb_pharmacie > 0)::INT + (nb_ecole > 0)::INT + (nb_supermarche > 0)::INT + (nb_boulangerie > 0)::INT
              WHEN 0 THEN 'Sous-équipée' WHEN 1 THEN 'Équipée' WHEN 2 THEN 'Équipée' WHEN 3 THEN 'Bien équipée'
              WHEN 4 THEN 'Bien équipée' ELSE 'Très équipée' END AS niveau_equipement
FROM g
