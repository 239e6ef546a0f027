-- Top twelve passing communes for the default profile.
-- needs: ranked_communes
SELECT CAST(rank AS INTEGER) AS position, code_commune, score, prix_m2_median,
       (SELECT count(*) FROM ranked_communes WHERE passes) AS n_passing
FROM ranked_communes WHERE passes AND rank <= 12
