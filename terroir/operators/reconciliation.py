"""Commune codes that the sources use and the commune registry doesn't know."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terroir.functions.codes import code_from_geo, is_commune_geo, pad_code
from terroir.operators.maps import boundary_features


def _counted(entries: DataFrame, source: str, code: Column) -> DataFrame:
    return entries.select(F.lit(source).alias("source"), code.alias("code")).groupBy("source", "code").agg(F.count("*").alias("n_entries"))


def _cube_codes(cubes: DataFrame) -> DataFrame:
    """The area of every observation of commune or district level; other columns of the documents are not read."""
    areas = cubes.select(F.explode("observations.dimensions.GEO").alias("geo"))
    return areas.filter(is_commune_geo("geo"))


def unknown_codes(registry: DataFrame, sales: DataFrame, cubes: dict[str, DataFrame], stations: DataFrame, boundaries: DataFrame) -> DataFrame:
    """One row per source and padded code that ``registry`` lacks, with the entries that it costs and their share.

    Entries without a code form a row with a null code.  Each source is reduced to its distinct codes before it meets
    the registry.
    """
    counts = _counted(sales, "property_mutations", pad_code("code_commune"))
    counts = counts.union(_counted(stations, "station_records", pad_code("codeinsee")))
    for name, docs in cubes.items():
        counts = counts.union(_counted(_cube_codes(docs), name, code_from_geo("geo")))
    counts = counts.union(_counted(boundary_features(boundaries), "boundary_files", pad_code("code")))
    known = registry.select(pad_code("code").alias("code"), F.lit(True).alias("known")).distinct()
    joined = counts.join(known, "code", "left")
    totals = joined.groupBy("source").agg(F.sum("n_entries").alias("total"))
    unknown = joined.filter("known is null").join(F.broadcast(totals), "source")  # one row per source
    return unknown.select("source", "code", "n_entries", (F.lit(100.0) * F.col("n_entries") / F.col("total")).alias("pct_entries"))
