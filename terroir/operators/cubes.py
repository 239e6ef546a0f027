"""Statistical cube documents flattened into Silver tables (census, income, ages, amenities)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terroir.functions.codes import code_from_geo, is_commune_geo, pad_code

# Latest vintage published by each source; a requested year is capped to it.
CENSUS_LATEST = 2022
INCOME_LATEST = 2023
AMENITY_LATEST = 2024

# The seven disjoint census age bands (overlapping bands are ignored).
AGE_BANDS = ["Y_LT15", "Y15T24", "Y25T39", "Y40T54", "Y55T64", "Y65T79", "Y_GE80"]
SEXES = ["F", "M", "_T"]
AMENITY_DOMAINS = ["A", "B", "C", "D", "E", "F", "G"]


def capped_vintage(requested: int, latest: int) -> int:
    return min(int(requested), latest)


def select_vintage(cubes: DataFrame, vintage: int | None) -> DataFrame:
    """Partition-style filter on the document year; ``None`` keeps every vintage."""
    return cubes if vintage is None else cubes.filter(F.col("year") == F.lit(vintage))


def flatten_cube(cubes: DataFrame) -> DataFrame:
    """One row per observation of commune or district level, with its padded code.

    Keeps the document year (not TIME_PERIOD), the dimensions as columns and
    the observed value.  Documents without observations produce nothing.
    """
    obs = cubes.select("year", "departement", F.explode("observations").alias("o"))
    dims = obs.select("year", "departement", "o.dimensions.*", F.col("o.measures.OBS_VALUE_NIVEAU.value").alias("value"))
    return dims.filter(is_commune_geo("GEO")).withColumn("code_insee", code_from_geo("GEO"))


def cube_communes(cubes: DataFrame) -> DataFrame:
    """Commune entries embedded in cube documents, with padded codes."""
    return cubes.select(F.inline("communes")).select(
        pad_code("code").alias("code_insee"),
        F.col("nom").alias("nom_commune"),
        F.col("codeDepartement").alias("code_departement"),
        F.col("codeRegion").alias("code_region"),
    )


def commune_referential(registry: DataFrame | None, census_cubes: DataFrame | None = None) -> DataFrame:
    """Code, name, department and region: one row per five-character code.

    The authoritative registry is used when given; otherwise the commune lists
    carried by census documents.  Among entries sharing a padded code the
    smallest (name, department, region) wins, so the result is deterministic.
    The table is bounded by the number of communes, not by sales volume.
    """
    if registry is not None:
        entries = registry.select(
            pad_code("code").alias("code_insee"),
            F.col("nom").alias("nom_commune"),
            "code_departement",
            "code_region",
        )
    else:
        entries = cube_communes(census_cubes)
    best = (
        entries.filter(F.col("code_insee").isNotNull())
        .groupBy("code_insee")
        .agg(F.min(F.struct("nom_commune", "code_departement", "code_region")).alias("e"))
    )
    return best.select("code_insee", "e.nom_commune", "e.code_departement", "e.code_region")


def census_population(census_cubes: DataFrame, referential: DataFrame, vintage: int | None = CENSUS_LATEST) -> DataFrame:
    """Total population per commune or district (SEX = AGE = '_T'), inner-joined to the referential."""
    cells = flatten_cube(select_vintage(census_cubes, vintage)).filter((F.col("SEX") == "_T") & (F.col("AGE") == "_T"))
    totals = cells.select("code_insee", F.round("value").cast("int").alias("population"), "year")
    joined = totals.join(referential, "code_insee", "inner")
    return joined.select("code_insee", "nom_commune", "code_departement", "code_region", "population", "year")


def income_median(income_cubes: DataFrame, vintage: int | None = INCOME_LATEST) -> DataFrame:
    """Median standard of living (MED_SL in EUR_YR) per commune or district, 2 dp.

    The department comes from the commune lists of the same vintage's
    documents (null when absent, as for most districts).
    """
    docs = select_vintage(income_cubes, vintage)
    cells = flatten_cube(docs).filter(
        (F.col("FILOSOFI_MEASURE") == "MED_SL") & (F.col("UNIT_MEASURE") == "EUR_YR") & F.col("value").isNotNull()
    )
    depts = (
        docs.select("year", F.inline("communes"))
        .select("year", pad_code("code").alias("code_insee"), F.col("codeDepartement").alias("code_departement"))
        .filter(F.col("code_insee").isNotNull())
        .groupBy("year", "code_insee")
        .agg(F.min("code_departement").alias("code_departement"))
    )
    values = cells.select("code_insee", F.round("value", 2).alias("revenu_median"), "year")
    joined = values.join(depts, ["year", "code_insee"], "left")
    return joined.select("code_insee", "code_departement", "revenu_median", "year")


def age_sex_cells(census_cubes: DataFrame, vintage: int | None = CENSUS_LATEST) -> DataFrame:
    """Population per commune, sex and disjoint age band; null values stay null."""
    cells = flatten_cube(select_vintage(census_cubes, vintage)).filter(
        F.col("SEX").isin(SEXES) & F.col("AGE").isin(AGE_BANDS)
    )
    return cells.select(
        "code_insee",
        F.col("SEX").alias("sex"),
        F.col("AGE").alias("age_band"),
        F.round("value").cast("int").alias("population"),
        "year",
    )


def facility_counts(amenity_cubes: DataFrame, vintage: int | None = AMENITY_LATEST) -> DataFrame:
    """Counts per commune or district and leaf facility type (domains A-G, totals dropped)."""
    cells = flatten_cube(select_vintage(amenity_cubes, vintage)).filter(
        F.col("FACILITY_DOM").isin(AMENITY_DOMAINS)
        & F.col("FACILITY_TYPE").rlike("^[A-G][0-9]")
        & F.col("value").isNotNull()
    )
    return cells.select(
        "code_insee",
        F.col("FACILITY_DOM").alias("facility_dom"),
        F.col("FACILITY_TYPE").alias("facility_type"),
        F.round("value").cast("int").alias("nb"),
        "year",
    )


def cube_profile(*cube_tables: DataFrame) -> DataFrame:
    """Documents, observations and departments per (dataset, year), before any cleaning.

    Each cube is reduced to per-document counts first (cubes differ in their
    observation structs), then the documents of all cubes are aggregated.
    """
    docs = None
    for t in cube_tables:
        part = t.select(
            "dataset", "year", "departement",
            F.col("communes").isNotNull().alias("has_communes"),
            F.when(F.col("observations").isNull(), F.lit(0)).otherwise(F.size("observations")).alias("n_obs"),
        )
        docs = part if docs is None else docs.unionByName(part)
    return docs.groupBy("dataset", "year").agg(
        F.count(F.lit(1)).alias("n_documents"),
        F.count_if(F.col("n_obs") > 0).alias("n_with_observations"),
        F.count_if("has_communes").alias("n_with_communes"),
        F.sum("n_obs").cast("long").alias("n_observations"),
        F.count_distinct("departement").alias("n_departements"),
    )
