-- Framing box of the enriched communes, restricted to metropolitan France when any point lies there.
-- needs: enriched_cities
WITH p AS (
    SELECT latitude AS lat, longitude AS lon,
           latitude BETWEEN 41 AND 51.5 AND longitude BETWEEN -5.5 AND 9.8 AS onshore
    FROM enriched_cities WHERE latitude IS NOT NULL AND longitude IS NOT NULL
), c AS (SELECT count(*) FILTER (WHERE onshore) AS n_on FROM p)
SELECT min(lat) AS lat_min, max(lat) AS lat_max, min(lon) AS lon_min, max(lon) AS lon_max
FROM p, c WHERE onshore OR n_on = 0
