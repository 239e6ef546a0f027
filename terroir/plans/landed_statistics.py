"""Cleaned census, income, amenity and station tables from the JSON documents of a landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from terroir.operators import cubes, stations
from terroir.plans.warehouse import Warehouse
from terroir.sources import schemas as S
from terroir.sources.landing import copy_order, is_manifest, json_text

DOCUMENTS = {"insee/": S.CENSUS_CUBE, "filosofi/": S.INCOME_CUBE, "bpe/": S.AMENITY_CUBE}
STATION_LISTS = {"sncf/gares.json": S.STATION_RECORDS, "sncf/frequentation.json": S.STATION_TRAFFIC}


def readable_documents(objects: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The latest valid copy of every JSON document, and key and time of every copy that is no valid JSON."""
    wanted = F.col("object_key").isin(list(STATION_LISTS))
    for folder in DOCUMENTS:
        wanted |= F.col("object_key").startswith(folder)
    copies = objects.filter(wanted & ~is_manifest()).withColumn("text", json_text())
    latest = copies.filter("text is not null").groupBy("object_key").agg(F.max_by("text", copy_order()).alias("text"))
    return latest, copies.filter("text is null").select("object_key", "modified_at").distinct()


def parsed(documents: DataFrame, folder: str) -> DataFrame:
    """The cube documents of one folder with their fixed columns."""
    own = documents.filter(F.col("object_key").startswith(folder))
    return own.select(F.from_json("text", DOCUMENTS[folder]).alias("d")).select("d.*")


def listed(documents: DataFrame, key: str) -> DataFrame:
    """The records of one station document."""
    envelope = T.StructType([T.StructField("records", T.ArrayType(STATION_LISTS[key]))])
    return documents.filter(F.col("object_key") == key).select(F.from_json("text", envelope).alias("d")).select(F.inline("d.records"))


def build(wh: Warehouse, objects: DataFrame, registry: DataFrame) -> None:
    """Write the five cleaned tables of every vintage landed; other vintages of the warehouse stay.

    Copies that can't be read are listed in ``unreadable_documents``, and an earlier copy stands for them.
    """
    latest, unreadable = readable_documents(objects)
    unreadable.write.mode("overwrite").parquet(wh.path("unreadable_documents"))
    latest.write.mode("overwrite").parquet(wh.path("staging", "documents"))
    latest = wh.spark.read.schema("object_key string, text string").parquet(wh.path("staging", "documents"))
    census, income, amenity = (parsed(latest, folder) for folder in DOCUMENTS)
    wh.write_silver(cubes.census_population(census, cubes.commune_referential(registry), None), "insee", ["year", "code_departement"])
    wh.write_silver(cubes.age_sex_cells(census, None), "insee_demographics", ["year"])
    wh.write_silver(cubes.income_median(income, None), "filosofi", ["year", "code_departement"])
    wh.write_silver(cubes.facility_counts(amenity, None), "bpe", ["year"])
    wh.write_silver(stations.stations_silver(*(listed(latest, key) for key in STATION_LISTS)), "sncf_gares")


def cleaned_values(wh: Warehouse) -> DataFrame:
    """The five tables in one: ``table_name, year, code, item, value``, a row per value."""
    tables = [
        ("insee", S.CENSUS_SILVER, "code_insee", F.lit("population"), "population", "year"),
        ("insee_demographics", S.AGE_SEX_SILVER, "code_insee", F.concat_ws(":", "sex", "age_band"), "population", "year"),
        ("filosofi", S.INCOME_SILVER, "code_insee", F.lit("revenu_median"), "revenu_median", "year"),
        ("bpe", S.AMENITY_SILVER, "code_insee", F.col("facility_type"), "nb", "year"),
        ("sncf_gares", S.STATIONS_SILVER, "code_uic", F.lit("frequentation"), "frequentation", "frequentation_year"),
    ]
    rows = None
    for name, schema, code, item, value, year in tables:
        part = wh.read_silver(name, schema).select(
            F.lit(name).alias("table_name"), F.col(year).cast("int").alias("year"), F.col(code).alias("code"),
            item.alias("item"), F.col(value).cast("double").alias("value"))
        rows = part if rows is None else rows.union(part)
    return rows
