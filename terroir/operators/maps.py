"""Map helpers computed on Spark: viewport clustering, framing box, boundary matching."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from terroir.functions.geo import mercator_x, mercator_x_value, mercator_y, mercator_y_value

CELL_PX = 64
LEAF_ONLY_MAX_POINTS = 400
VIEWPORT_PADDING = 0.25
# Box of metropolitan France used to frame the map (latitudes, longitudes).
ONSHORE_LAT = (41.0, 51.5)
ONSHORE_LON = (-5.5, 9.8)


def grid_clusters(points: DataFrame, zoom: int, south: float, west: float, north: float, east: float,
                  selected: str | None = None) -> DataFrame:
    """Bucket commune points into 64-pixel Web Mercator cells of the viewport.

    ``points`` has code_commune, latitude, longitude.  Points outside the
    viewport widened by 25% are dropped; the selected point and points alone
    in their cell are leaves; other cells are clusters with count and mean
    position.  With at most 400 points in all, every point is a leaf.
    """
    pts = points.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    n_points = pts.select(F.count(F.lit(1))).scalar()
    few = n_points <= F.lit(LEAF_ONLY_MAX_POINTS)
    dh, dw = (north - south) * VIEWPORT_PADDING, (east - west) * VIEWPORT_PADDING
    inside = F.col("latitude").between(south - dh, north + dh) & F.col("longitude").between(west - dw, east + dw)
    x0, y0 = mercator_x_value(west, zoom), mercator_y_value(north, zoom)
    sel = F.lit(False) if selected is None else (F.col("code_commune") == F.lit(selected))
    cells = pts.filter(few | inside).select(
        "code_commune", "latitude", "longitude",
        F.floor((mercator_x("longitude", zoom) - x0) / CELL_PX).cast("long").alias("cell_x"),
        F.floor((mercator_y("latitude", zoom) - y0) / CELL_PX).cast("long").alias("cell_y"),
        F.when(few | sel, F.col("code_commune")).alias("own"),
    )
    groups = cells.groupBy("cell_x", "cell_y", "own").agg(
        F.count(F.lit(1)).alias("count"), F.avg("latitude").alias("latitude"), F.avg("longitude").alias("longitude"),
        F.min("code_commune").alias("any_code"),
    )
    leaf = F.col("own").isNotNull() | (F.col("count") == 1)
    return groups.select(
        F.when(leaf, "leaf").otherwise("cluster").alias("kind"), "cell_x", "cell_y",
        F.when(leaf, F.coalesce("own", "any_code")).alias("code_commune"), "count", "latitude", "longitude",
    )


def map_bounds(points: DataFrame) -> DataFrame:
    """Framing box of the onshore (metropolitan) points, or of all points when none is onshore."""
    pts = points.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    lat, lon = F.col("latitude"), F.col("longitude")
    on = lat.between(*ONSHORE_LAT) & lon.between(*ONSHORE_LON)
    agg = pts.agg(
        F.count_if(on).alias("n_on"),
        F.min(F.when(on, lat)).alias("a1"), F.max(F.when(on, lat)).alias("a2"),
        F.min(F.when(on, lon)).alias("o1"), F.max(F.when(on, lon)).alias("o2"),
        F.min(lat).alias("b1"), F.max(lat).alias("b2"), F.min(lon).alias("p1"), F.max(lon).alias("p2"),
    )
    any_on = F.col("n_on") > 0
    return agg.select(
        F.when(any_on, F.col("a1")).otherwise(F.col("b1")).alias("lat_min"),
        F.when(any_on, F.col("a2")).otherwise(F.col("b2")).alias("lat_max"),
        F.when(any_on, F.col("o1")).otherwise(F.col("p1")).alias("lon_min"),
        F.when(any_on, F.col("o2")).otherwise(F.col("p2")).alias("lon_max"),
    )


FEATURE_COLLECTION = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("features", T.ArrayType(T.StructType([
        T.StructField("type", T.StringType()),
        T.StructField("properties", T.StructType([
            T.StructField("code", T.StringType()), T.StructField("nom", T.StringType()),
        ])),
        T.StructField("geometry", T.StringType()),
    ]))),
])


def boundary_features(boundary_files: DataFrame) -> DataFrame:
    """One row per boundary feature: department, code and name as given, geometry as compact JSON."""
    parsed = boundary_files.select("departement", F.from_json("geojson", FEATURE_COLLECTION).alias("fc"))
    feats = parsed.select("departement", F.explode("fc.features").alias("f"))
    return feats.select(
        "departement", F.col("f.properties.code").alias("code"), F.col("f.properties.nom").alias("nom"),
        F.col("f.geometry").alias("geometry"),
    )


def boundary_metrics(boundary_files: DataFrame, scored: DataFrame) -> DataFrame:
    """Every feature with its scored commune (left match on code); unmatched features have no data."""
    feats = boundary_features(boundary_files)
    m = scored.select(F.col("code_commune").alias("_code"), "score", "prix_m2_median", "affordability_class",
                      F.lit(True).alias("_hit"))
    out = feats.join(m, feats["code"] == m["_code"], "left")
    return out.select(
        "departement", "code", "nom", F.coalesce("_hit", F.lit(False)).alias("has_data"), "score",
        "prix_m2_median", "affordability_class", "geometry",
    )
