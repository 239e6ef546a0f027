-- Latest income row per code.
-- needs: income_median
SELECT code_insee, arg_max({'y': year, 'rev': revenu_median}, year) AS i FROM income_median GROUP BY code_insee
