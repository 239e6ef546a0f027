"""Silver and Gold tables of a workspace, each built once from its inputs.

Silver tables keep every vintage found in the sources (as if the cleaning job
had run for each one); Gold tables are built from Silver only.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from terroir.operators import amenities, cubes, demographics, market, sales, serving, stations, transport
from terroir.plans.workspace import Workspace

log = logging.getLogger(__name__)


def sales_silver(ws: Workspace) -> DataFrame:
    """The cleaned sales table of the workspace (partitioned by sale year); row counts are logged.

    The operational table kept by the jobs is partitioned by sale year and
    department (see :mod:`terroir.plans.refresh`).
    """
    observed = []

    def build():
        cleaned, rows_in, rows_out = sales.clean_sales_counted(ws.sources.read("property_mutations"))
        observed.extend([rows_in, rows_out])
        return cleaned.hint("rebalance", "year")

    out = ws.materialize("silver", "dvf", build, partition_by=["year"])
    if observed and ws.built("silver", "dvf"):
        log.info("cleaned sales: %s raw rows in, %s rows out", observed[0].get["rows"], observed[1].get["rows"])
    return out


def referential(ws: Workspace) -> DataFrame:
    def build():
        registry = ws.sources.read("commune_registry") if ws.sources.exists("commune_registry") else None
        return cubes.commune_referential(registry, ws.sources.read("census_cubes"))
    return ws.materialize("silver", "referential", build)


def census_silver(ws: Workspace) -> DataFrame:
    return ws.materialize(
        "silver", "insee",
        lambda: cubes.census_population(ws.sources.read("census_cubes"), referential(ws), vintage=None),
        partition_by=["year"],
    )


def income_silver(ws: Workspace) -> DataFrame:
    return ws.materialize(
        "silver", "filosofi",
        lambda: cubes.income_median(ws.sources.read("income_cubes"), vintage=None),
        partition_by=["year"],
    )


def age_sex_silver(ws: Workspace) -> DataFrame:
    return ws.materialize(
        "silver", "insee_demographics",
        lambda: cubes.age_sex_cells(ws.sources.read("census_cubes"), vintage=None),
        partition_by=["year"],
    )


def amenity_silver(ws: Workspace) -> DataFrame:
    return ws.materialize(
        "silver", "bpe",
        lambda: cubes.facility_counts(ws.sources.read("amenity_cubes"), vintage=None),
        partition_by=["year"],
    )


def stations_silver(ws: Workspace) -> DataFrame:
    return ws.materialize(
        "silver", "sncf_gares",
        lambda: stations.stations_silver(ws.sources.read("station_records"), ws.sources.read("station_traffic")),
    )


# ---- Gold ---------------------------------------------------------------------------------


def city_metrics(ws: Workspace) -> DataFrame:
    return ws.materialize(
        "gold", "city_metrics",
        lambda: market.city_metrics(sales_silver(ws), census_silver(ws), income_silver(ws)),
    )


def district_metrics(ws: Workspace) -> DataFrame:
    return ws.materialize(
        "gold", "arrondissement_metrics",
        lambda: market.district_metrics(sales_silver(ws), census_silver(ws), income_silver(ws)),
    )


def monthly_trend(ws: Workspace) -> DataFrame:
    return ws.materialize("gold", "city_price_trend", lambda: market.monthly_trend(sales_silver(ws)))


def price_by_type(ws: Workspace) -> DataFrame:
    return ws.materialize("gold", "housing_price_by_type", lambda: market.price_by_type(sales_silver(ws)))


def demographic_profile(ws: Workspace) -> DataFrame:
    return ws.materialize(
        "gold", "commune_profile", lambda: demographics.demographic_profile(age_sex_silver(ws))
    )


def station_table(ws: Workspace) -> DataFrame:
    return ws.materialize("gold", "gares", lambda: stations.station_table(stations_silver(ws)))


def commune_transport(ws: Workspace) -> DataFrame:
    return ws.materialize(
        "gold", "commune_transport", lambda: transport.commune_transport(station_table(ws), sales_silver(ws))
    )


def commune_equipment(ws: Workspace) -> DataFrame:
    return ws.materialize("gold", "commune_equipements", lambda: amenities.amenity_pivot(amenity_silver(ws)))


def enriched_cities(ws: Workspace) -> DataFrame:
    """The enriched commune table, stored sorted by commune code."""
    return ws.materialize(
        "gold", "enriched_cities",
        lambda: serving.enriched_cities(
            city_metrics(ws), commune_transport(ws), commune_equipment(ws), demographic_profile(ws)
        ).orderBy("code_commune"),  # by ranges: the files' codes don't overlap
    )
