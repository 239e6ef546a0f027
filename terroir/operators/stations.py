"""Rail station records and passenger counts into the station tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terroir.functions.codes import pad_code, rollup_code

# Passenger count columns, most recent first.
TRAFFIC_YEARS = [2024, 2023, 2022]


def latest_traffic(traffic: DataFrame, years: list[int] = TRAFFIC_YEARS) -> DataFrame:
    """First non-null passenger count among the listed years, with the year it came from."""
    cols = [F.col(f"total_voyageurs_{y}") for y in years]
    year = None
    for y, c in zip(years, cols):
        year = (F.when if year is None else year.when)(c.isNotNull(), F.lit(y))
    return traffic.select(
        F.col("code_uic_complet"),
        F.coalesce(*cols).cast("int").alias("frequentation"),
        year.cast("smallint").alias("frequentation_year"),
    )


def _first_token(c: str):
    return F.trim(F.substring_index(F.col(c), ";", 1))


def station_primary(records: DataFrame) -> DataFrame:
    """Primary UIC code and segment (first ';' token, trimmed), padded commune, flat position."""
    out = records.select(
        _first_token("codes_uic").alias("code_uic"),
        F.col("nom").alias("nom_gare"),
        pad_code("codeinsee").alias("code_commune"),
        _first_token("segment_drg").alias("segment_drg"),
        F.col("position_geographique.lon").alias("longitude"),
        F.col("position_geographique.lat").alias("latitude"),
    )
    return out.filter(F.col("code_uic").isNotNull() & (F.col("code_uic") != ""))


def stations_silver(records: DataFrame, traffic: DataFrame) -> DataFrame:
    """One row per primary UIC code, left-joined to its latest traffic.

    When several records or traffic rows share a code, the smallest joined
    combination is kept whole, so reruns give the same row.  Both inputs are
    bounded by the national station count.
    """
    joined = station_primary(records).join(
        latest_traffic(traffic), F.col("code_uic") == F.col("code_uic_complet"), "left"
    )
    cols = ["nom_gare", "code_commune", "segment_drg", "longitude", "latitude", "frequentation", "frequentation_year"]
    best = joined.groupBy("code_uic").agg(F.min(F.struct(*cols)).alias("s"))
    return best.select(
        "code_uic", "s.nom_gare", "s.code_commune", "s.segment_drg", "s.longitude", "s.latitude",
        "s.frequentation", "s.frequentation_year",
    )


def station_table(stations: DataFrame) -> DataFrame:
    """Published station table: commune rolled up to the parent city."""
    return stations.select(
        "code_uic",
        "nom_gare",
        rollup_code("code_commune").alias("code_commune"),
        "segment_drg",
        F.col("frequentation").cast("int").alias("frequentation"),
        F.col("frequentation_year").cast("smallint").alias("frequentation_year"),
        "longitude",
        "latitude",
    )
