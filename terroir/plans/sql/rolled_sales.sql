-- Cleaned sales with district codes counted under their parent city.
-- needs: cleaned_sales
SELECT * REPLACE (CASE WHEN starts_with(code_commune, '751') THEN '75056'
                       WHEN starts_with(code_commune, '6938') THEN '69123'
                       WHEN starts_with(code_commune, '132') THEN '13055'
                       ELSE code_commune END AS code_commune)
FROM cleaned_sales
