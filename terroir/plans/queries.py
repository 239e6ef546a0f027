"""Queries over a folder of source tables, one function per question.

Each function takes ``(spark, source_dir)`` and returns a lazy DataFrame.
Cleaned and Gold tables come from the folder's :class:`Workspace`, built once
and reused; parameters keep the product's defaults and can be changed by
calling the operators directly.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terroir.operators import (
    catalogue, corrections, cubes, ingest, locations, maps, market, narrative, price_index, price_model, quality,
    reconciliation, serving,
)
from terroir.plans import layers
from terroir.plans.workspace import Workspace


def _ws(spark: SparkSession, source_dir: str) -> Workspace:
    return Workspace.of(spark, source_dir)


# ---- Silver -------------------------------------------------------------------------------


def commune_referential(spark: SparkSession, source_dir: str) -> DataFrame:
    return layers.referential(_ws(spark, source_dir))


def cube_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _ws(spark, source_dir).sources
    return cubes.cube_profile(src.read("census_cubes"), src.read("income_cubes"), src.read("amenity_cubes"))


# ---- Gold ---------------------------------------------------------------------------------


def city_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return layers.city_metrics(_ws(spark, source_dir))


def affordability_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    return layers.city_metrics(_ws(spark, source_dir)).select(
        "code_commune", "year", "affordability_years", "m2_par_an", "affordability_class", "type_commune"
    )


def district_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return layers.district_metrics(_ws(spark, source_dir))


def monthly_price_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return layers.monthly_trend(_ws(spark, source_dir))


def price_by_type(spark: SparkSession, source_dir: str) -> DataFrame:
    return layers.price_by_type(_ws(spark, source_dir))


def demographic_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return layers.demographic_profile(_ws(spark, source_dir))


def station_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return layers.station_table(_ws(spark, source_dir))


def commune_transport(spark: SparkSession, source_dir: str) -> DataFrame:
    return layers.commune_transport(_ws(spark, source_dir))


def commune_equipment(spark: SparkSession, source_dir: str) -> DataFrame:
    return layers.commune_equipment(_ws(spark, source_dir))


def approx_price_medians(spark: SparkSession, source_dir: str) -> DataFrame:
    return market.approx_price_medians(layers.sales_silver(_ws(spark, source_dir)))


# ---- serving ------------------------------------------------------------------------------


def enriched_cities(spark: SparkSession, source_dir: str) -> DataFrame:
    return layers.enriched_cities(_ws(spark, source_dir))


def national_headline(spark: SparkSession, source_dir: str) -> DataFrame:
    return serving.national_headline(layers.enriched_cities(_ws(spark, source_dir)))


def national_modal_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    return serving.modal_classes(layers.enriched_cities(_ws(spark, source_dir)))


def national_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return serving.national_by_year(layers.city_metrics(_ws(spark, source_dir)))


def national_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return serving.national_trend(layers.monthly_trend(_ws(spark, source_dir)))


def national_by_type(spark: SparkSession, source_dir: str) -> DataFrame:
    return serving.national_by_type(layers.price_by_type(_ws(spark, source_dir)))


def national_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    enriched = layers.enriched_cities(_ws(spark, source_dir))
    return serving.national_gap(enriched, serving.national_headline(enriched))


def city_listing(spark: SparkSession, source_dir: str, departement: str | None = None, q: str | None = None,
                 sort: str = "prix_m2_median", order: str = "desc", page: int = 1, size: int = 50) -> DataFrame:
    return serving.city_listing(layers.enriched_cities(_ws(spark, source_dir)), departement, q, sort, order, page, size)


def city_name_search(spark: SparkSession, source_dir: str, q: str = "lyon") -> DataFrame:
    listing = serving.city_listing(layers.enriched_cities(_ws(spark, source_dir)), None, q, page=1, size=8)
    return listing.select("position", "code_commune", "nom_commune", "code_departement", "prix_m2_median")


def listing_page_totals(spark: SparkSession, source_dir: str, departement: str | None = None, q: str | None = None,
                        page: int = 1, size: int = 50) -> DataFrame:
    return serving.page_totals(layers.enriched_cities(_ws(spark, source_dir)), departement, q, page, size)


def city_detail(spark: SparkSession, source_dir: str, code_commune: str | None = None) -> DataFrame:
    ws = _ws(spark, source_dir)
    detail = serving.city_detail(layers.enriched_cities(ws), layers.city_metrics(ws), layers.monthly_trend(ws), code_commune)
    return detail.select("code_commune", "nom_commune", "year", "prix_m2_median", "affordability_class",
                         "desserte_class", "niveau_equipement", "history", "trend")


def district_detail(spark: SparkSession, source_dir: str, code: str | None = None) -> DataFrame:
    detail = serving.district_detail(layers.district_metrics(_ws(spark, source_dir)), code)
    return detail.select("code_arrondissement", "nom_arrondissement", "code_commune_parent", "year",
                         "prix_m2_median", "affordability_years", "history")


def price_listing(spark: SparkSession, source_dir: str, code_commune: str | None = None, type_local: str | None = None,
                  page: int = 1, size: int = 50) -> DataFrame:
    return serving.price_listing(layers.price_by_type(_ws(spark, source_dir)), code_commune, type_local, page, size)


def district_listing(spark: SparkSession, source_dir: str, departement: str | None = None,
                     code_commune_parent: str | None = None, sort: str = "code_arrondissement", order: str = "asc",
                     page: int = 1, size: int = 50) -> DataFrame:
    return serving.district_listing(layers.district_metrics(_ws(spark, source_dir)), departement, code_commune_parent,
                                    sort, order, page, size)


def station_listing(spark: SparkSession, source_dir: str, code_commune: str | None = None,
                    departement: str | None = None, page: int = 1, size: int = 200) -> DataFrame:
    return serving.station_listing(layers.station_table(_ws(spark, source_dir)), code_commune, departement, page, size)


def popular_cities(spark: SparkSession, source_dir: str, k: int = 4) -> DataFrame:
    from terroir.operators.ordering import top_k
    enriched = layers.enriched_cities(_ws(spark, source_dir))
    best = top_k(enriched, [F.col("nb_transactions").desc_nulls_last(), F.col("code_commune").asc()], k, "rank")
    return best.select(F.col("rank").cast("int").alias("rank"), "code_commune", "nom_commune", "nb_transactions")


def affordability_ranking(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    """Which communes are most affordable in their latest year: fewest years of income for 70 m2."""
    from terroir.operators.ordering import top_k
    cm = layers.city_metrics(_ws(spark, source_dir)).filter(F.col("code_commune").isNotNull())
    latest = market.latest_per_key(cm, "code_commune").filter(F.col("affordability_years").isNotNull())
    best = top_k(latest, [F.col("affordability_years").asc(), F.col("code_commune").asc()], k, "rank")
    return best.select(F.col("rank").cast("int").alias("rank"), "code_commune", "nom_commune", "year",
                       "affordability_years", "prix_m2_median", "revenu_median", "affordability_class")


def top_per_department(spark: SparkSession, source_dir: str, departements: list[str] | None = None,
                       communes_per_department: int = 200, stations_per_department: int = 1000) -> DataFrame:
    from pyspark.sql import Window
    ws = _ws(spark, source_dir)
    enriched = layers.enriched_cities(ws)
    stations = layers.station_table(ws).filter(F.col("longitude").isNotNull() & F.col("latitude").isNotNull()) \
        .withColumn("departement", F.substring("code_commune", 1, 2))
    if departements is not None:
        enriched = enriched.filter(F.col("code_departement").isin(departements))
        stations = stations.filter(F.col("departement").isin(departements))
    wc = Window.partitionBy("code_departement").orderBy(F.col("nb_transactions").desc_nulls_last(), F.col("code_commune").asc())
    ws_ = Window.partitionBy("departement").orderBy(F.col("frequentation").desc_nulls_last(), F.col("code_uic").asc())
    communes = enriched.filter(F.col("code_departement").isNotNull()).withColumn("rank", F.row_number().over(wc)).filter(
        F.col("rank") <= communes_per_department).select(
        F.lit("commune").alias("kind"), F.col("code_departement").alias("departement"), F.col("rank").cast("int"),
        F.col("code_commune").alias("item_code"), F.col("nb_transactions").cast("long").alias("measure"))
    gares = stations.filter(F.col("departement").isNotNull()).withColumn("rank", F.row_number().over(ws_)).filter(
        F.col("rank") <= stations_per_department).select(
        F.lit("station").alias("kind"), "departement", F.col("rank").cast("int"),
        F.col("code_uic").alias("item_code"), F.col("frequentation").cast("long").alias("measure"))
    return communes.unionByName(gares)


# ---- buyer scoring ------------------------------------------------------------------------


# ---- trends -------------------------------------------------------------------------------


# ---- narrative ----------------------------------------------------------------------------


# ---- maps ---------------------------------------------------------------------------------


def grid_clusters(spark: SparkSession, source_dir: str, zoom: int = 6, south: float = 41.0, west: float = -5.5,
                  north: float = 51.5, east: float = 9.8, selected: str | None = None) -> DataFrame:
    points = layers.enriched_cities(_ws(spark, source_dir)).select("code_commune", "latitude", "longitude")
    return maps.grid_clusters(points, zoom, south, west, north, east, selected)


def map_bounds(spark: SparkSession, source_dir: str, departement: str | None = None) -> DataFrame:
    points = layers.enriched_cities(_ws(spark, source_dir))
    if departement is not None:
        points = points.filter(F.col("code_departement") == departement)
    return maps.map_bounds(points.select("latitude", "longitude"))


# ---- landing and quality ------------------------------------------------------------------


def pending_partitions(spark: SparkSession, source_dir: str, dataset: str = "dvf", years: list[int] | None = None,
                       overwrite: bool = False) -> DataFrame:
    src = _ws(spark, source_dir).sources
    return ingest.pending_partitions(src.read("landed_files"), src.read("commune_registry"), dataset, years, overwrite)


def bronze_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    return ingest.landed_manifest(_ws(spark, source_dir).sources.read("landed_files"))


def landed_file_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digest, size and record count of every landed file, against the manifests stored beside them."""
    return ingest.landed_file_status(_ws(spark, source_dir).sources.read("landing_objects"))


def latest_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.latest_reports(_ws(spark, source_dir).sources.read("quality_reports"))


def quality_run_summaries(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.run_summaries(_ws(spark, source_dir).sources.read("quality_reports"))


def quality_checks(spark: SparkSession, source_dir: str, rules: list[quality.Rule] | None = None) -> DataFrame:
    """The cleaned sales table against a rule list (the shipped sales rules by default)."""
    table = layers.sales_silver(_ws(spark, source_dir))
    results = quality.evaluate(table, rules if rules is not None else quality.sales_rules())
    return results.select("rule_order", "name", "type", "severity", "passed", "observed", "threshold", "detail", "status")


def quality_regressions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every stored report in which a quality rule began to fail or passed again."""
    return quality.verdict_changes(_ws(spark, source_dir).sources.read("quality_reports"))


def code_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Commune codes of each source that the registry doesn't know, with the entries they cost."""
    read = _ws(spark, source_dir).sources.read
    cube_tables = {name: read(name) for name in ("census_cubes", "income_cubes", "amenity_cubes")}
    return reconciliation.unknown_codes(read("commune_registry"), read("property_mutations"), cube_tables,
                                        read("station_records"), read("boundary_files"))


def sale_file_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales that each corrected copy of a landed sale file added, withdrew or changed."""
    return corrections.sale_file_changes(_ws(spark, source_dir).sources.read("landing_objects"))


def mix_adjusted_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarterly price index per department and nationwide, over the communes and types sold in both quarters."""
    return price_index.mix_adjusted_index(layers.sales_silver(_ws(spark, source_dir)))


def dwelling_price_model(spark: SparkSession, source_dir: str, year: int = 2025) -> DataFrame:
    """Unit prices of a year's sales as estimated from the sales before it, beside the prices paid."""
    return price_model.estimate_unit_prices(layers.sales_silver(_ws(spark, source_dir)), year)


def sale_location_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each sale lies in the commune it is filed under, and where it lies otherwise."""
    ws = _ws(spark, source_dir)
    return locations.locate_sales(layers.sales_silver(ws), ws.sources.read("boundary_files"))


def published_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nulls, distinct values, ranges and text lengths of every column of the published tables."""
    tables = [city_metrics, district_metrics, monthly_price_trend, price_by_type, demographic_profile, station_table,
              commune_transport, commune_equipment]
    profiled = [catalogue.column_profile(table(spark, source_dir), table.__name__) for table in tables]
    return reduce(DataFrame.unionByName, profiled)


def district_name_search(spark: SparkSession, source_dir: str, q: str = "lyon") -> DataFrame:
    """The first eight city districts whose name contains the typed text, dearest first."""
    return serving.district_search(layers.district_metrics(_ws(spark, source_dir)), q)


def sales_cleaning_yield(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many raw sale rows survive each cleaning step, per source file, with the median unit price."""
    from terroir.operators.sales import cleaning_yield

    return cleaning_yield(_ws(spark, source_dir).sources.read("property_mutations"))
