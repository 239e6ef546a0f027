"""Checking sale positions against the commune boundaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terroir.operators.maps import boundary_features

#: Height and width in degrees of the cells in which sales meet boundaries.
CELL_HEIGHT = 0.02
CELL_WIDTH = 0.25

RINGS = "array<array<array<double>>>"


def _row(y: Column) -> Column:
    return F.floor(y / CELL_HEIGHT)


def _column(x: Column) -> Column:
    return F.floor(x / CELL_WIDTH)


def boundary_strips(boundary_files: DataFrame) -> DataFrame:
    """Every polygon cut into horizontal strips: commune code, cell and the edges that reach into the strip.

    A sale needs only the edges at its own height to tell whether it lies inside, a handful instead of the whole outline.
    Features without a code, with another geometry or with unreadable coordinates are left out.
    """
    shape = lambda kind: F.from_json("geometry", f"type string, coordinates {kind}")
    shapes = boundary_features(boundary_files).filter("code is not null").select("code", shape(RINGS).alias("one"), shape(f"array<{RINGS}>").alias("many"))
    polygons = shapes.select("code", F.explode(
        F.when(F.col("one.type") == "Polygon", F.array("one.coordinates")).when(F.col("many.type") == "MultiPolygon", F.col("many.coordinates"))
    ).alias("rings"))

    def ring_edges(ring: Column) -> Column:
        def edge(point: Column, i: Column) -> Column:
            end = F.get(ring, (i + 1) % F.size(ring))
            return F.struct(F.get(point, 0).alias("x1"), F.get(point, 1).alias("y1"), F.get(end, 0).alias("x2"), F.get(end, 1).alias("y2"))
        return F.transform(ring, edge)

    low = lambda e: _row(F.least(e.y1, e.y2))
    high = lambda e: _row(F.greatest(e.y1, e.y2))
    edges = polygons.select("code", F.flatten(F.transform("rings", ring_edges)).alias("outline"))
    strips = edges.select("code", "outline", F.explode(F.sequence(
        F.array_min(F.transform("outline", low)), F.array_max(F.transform("outline", high)))).alias("row"))
    cut = strips.select("code", "row", F.filter("outline", lambda e: F.col("row").between(low(e), high(e))).alias("edges"))
    west = F.array_min(F.transform("edges", lambda e: F.least(e.x1, e.x2)))
    east = F.array_max(F.transform("edges", lambda e: F.greatest(e.x1, e.x2)))
    return cut.select("code", "row", F.explode(F.sequence(_column(west), _column(east))).alias("column"), "edges")


def locate_sales(sales: DataFrame, boundary_files: DataFrame) -> DataFrame:
    """Whether each located sale lies in the commune it is filed under, and where it lies otherwise.

    ``status`` is ``inside``, ``elsewhere`` or ``nowhere``; ``located_code`` is the commune that holds the sale, the smallest
    code if several do.  Sales and strips meet by cell; a ray from the sale to the east tells inside from outside.
    """
    placed = sales.filter("longitude is not null and latitude is not null").select(
        "id_mutation", "code_commune", "longitude", "latitude", _row(F.col("latitude")).alias("row"), _column(F.col("longitude")).alias("column"))
    x, y = F.col("longitude"), F.col("latitude")

    def crossed(e: Column) -> Column:
        meets = e.x1 + (e.x2 - e.x1) * F.try_divide(y - e.y1, e.y2 - e.y1)
        return ((e.y1 > y) != (e.y2 > y)) & (x < meets)

    holds = F.size(F.filter("edges", crossed)) % 2 == 1
    met = placed.join(boundary_strips(boundary_files), ["row", "column"], "left").select(
        "id_mutation", "code_commune", F.when(holds, F.col("code")).alias("code"))
    found = met.groupBy("id_mutation", "code_commune").agg(
        F.coalesce(F.bool_or(F.col("code") == F.col("code_commune")), F.lit(False)).alias("own"), F.min("code").alias("other"))
    return found.select(
        "id_mutation", "code_commune",
        F.when(F.col("own"), "inside").when(F.col("other").isNotNull(), "elsewhere").otherwise("nowhere").alias("status"),
        F.when(F.col("own"), F.col("code_commune")).otherwise(F.col("other")).alias("located_code"))
