"""Refresh jobs: clean sources into Silver, build, gate and publish Gold, report rows per table.

Every step overwrites what it owns (whole tables, or only the partitions it
writes), so a job can be rerun, or restarted after a stop at any step, and
leaves the same tables as one clean run.  Quality gates run on the staged
Gold tables *before* publication: when a critical rule fails, the earlier
published tables stay as they were.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terroir.operators import amenities, cubes, demographics, ingest, market, quality, sales, stations, transport
from terroir.sources import schemas as S
from terroir.sources.tables import SourceTables
from terroir.plans import sales_table
from terroir.plans.release import KEYS
from terroir.plans.warehouse import Warehouse

log = logging.getLogger(__name__)

GOLD_SUITES = {
    "city_metrics": ("gold_city_metrics", quality.city_metrics_rules),
    "commune_profile": ("gold_demographics", quality.demographics_rules),
    "commune_transport": ("gold_mobility", quality.transport_rules),
    "commune_equipements": ("gold_services", quality.equipment_rules),
}


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def _counts(spark: SparkSession, counts: list[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame(counts, "table_name string, n_rows bigint")


@dataclass(frozen=True)
class Publication:
    """What a run built, and whether its tables are now the published ones."""

    built: dict[str, int]
    apart: dict[str, int]
    failed: list[str]

    @property
    def released(self) -> bool:
        return not self.failed


def required_columns(rules: list[quality.Rule]) -> list[str]:
    """Columns that a suite wants complete."""
    return [c for rule in rules if rule.type == "completeness" for c in rule.columns]


def publish_together(wh: Warehouse, built: dict[str, DataFrame], checked_at: dt.datetime,
                     min_rows: int | None = None, with_sales: bool = False) -> Publication:
    """Write all built tables as one version, gate those with a suite, and release it if no critical rule failed.

    Rows that lack a key, or a value that a suite wants complete, are stored apart first: they are neither gated nor
    published.  ``with_sales`` also holds the cleaned sales, from which the tables are built, to their suite.
    """
    suites = {name: suite() if min_rows is None else suite(min_rows=min_rows) for name, (_, suite) in GOLD_SUITES.items()}
    version = wh.releases.next_version()
    staged, n_built, n_apart = {}, {}, {}
    for name, df in built.items():
        required = dict.fromkeys(KEYS[name] + required_columns(suites.get(name, [])))
        staged[name] = wh.releases.stage(version, name, df, list(required))
        n_apart[name] = wh.releases.read_entry(staged[name], apart=True).count()
        n_built[name] = wh.releases.read_entry(staged[name]).count() + n_apart[name]
    gated = [(wh.releases.read_entry(staged[name]), GOLD_SUITES[name][0], suites[name]) for name in built if name in GOLD_SUITES]
    if with_sales:
        rules = quality.sales_rules() if min_rows is None else quality.sales_rules(min_rows)
        incomplete = F.greatest(*[F.col(c).isNull() for c in required_columns(rules)])
        sales_rows = wh.read_silver("dvf", S.SALES_SILVER)
        sales_rows.filter(incomplete).write.mode("overwrite").parquet(wh.path("apart", "dvf"))
        gated.insert(0, (sales_rows.filter(~incomplete), "dvf_silver", rules))
    failed = []
    for df, dataset, rules in gated:
        results = quality.evaluated(quality.evaluate(df, rules))
        wh.store_report(results, dataset, checked_at)
        if quality.critical_failures(results) > 0:
            failed.append(dataset)
    if not failed:
        wh.releases.release(version, staged)
        if wh.jdbc is not None:
            for name in built:
                wh.jdbc.publish(wh.releases.read(name), name)
    return Publication(n_built, n_apart, failed)


def gate_and_publish(wh: Warehouse, built: dict[str, DataFrame], checked_at: dt.datetime,
                     min_rows: int | None = None, strict: bool = False, with_sales: bool = False) -> list[tuple[str, int]]:
    """:func:`publish_together`, with the rows built per table as result; ``strict`` fails the run on a critical failure."""
    done = publish_together(wh, built, checked_at, min_rows, with_sales)
    if strict and done.failed:
        raise quality.QualityGateFailed(f"critical quality rules failed for {', '.join(done.failed)}; nothing published")
    return list(done.built.items())


# ---- Silver steps -------------------------------------------------------------------------


def land_pending_sales(wh: Warehouse, src: SourceTables, years: list[int], departements: list[str] | None,
                       overwrite: bool = False, ingested_at: dt.datetime | None = None) -> int:
    """Land the (year, departement) sale files not yet in the manifest (all of them if ``overwrite``)."""
    registry = src.read("commune_registry")
    if departements is not None:
        registry = registry.filter(F.col("code_departement").isin(departements))
    pending = ingest.pending_partitions(wh.landed_keys("dvf"), registry, "dvf", years, overwrite)
    return wh.land_sales(src.read("property_mutations"), pending.select("year", "departement"), ingested_at or _now())


def build_sales_silver(wh: Warehouse, year: int | list[int], departements: list[str] | None = None) -> int:
    """Clean the landed sale files of ``year`` (or of several years) in place of their earlier rows; returns the rows written."""
    years = year if isinstance(year, list) else [year]
    replaced = F.col("source_year").isin([str(y) for y in years])
    if departements is not None:
        replaced &= F.col("source_departement").isin(departements)
    return _clean_sales(wh, wh.read_landed_sales(years, departements), replaced)


def write_raw_sales_silver(wh: Warehouse, raw: DataFrame) -> int:
    """Clean all raw sale rows (with their source file key) in place of the whole cleaned table."""
    return _clean_sales(wh, raw, None)


def _clean_sales(wh: Warehouse, raw: DataFrame, replaced: Column | None) -> int:
    keyed = raw.withColumnsRenamed({"year": "source_year", "departement": "source_departement"})
    cleaned, rows_in, rows_out = sales.clean_sales_counted(keyed, ("source_year", "source_departement"))
    sales_table.replace_files(cleaned, wh.path("silver", "dvf"), replaced)
    log.info("cleaned sales: %s raw rows in, %s rows out", rows_in.get["rows"], rows_out.get["rows"])
    return rows_out.get["rows"]


CUBE_TABLES = {
    # table: (cube source, partition columns, schema, latest vintage)
    "insee": ("census_cubes", ["year", "code_departement"], S.CENSUS_SILVER, cubes.CENSUS_LATEST),
    "filosofi": ("income_cubes", ["year", "code_departement"], S.INCOME_SILVER, cubes.INCOME_LATEST),
    "insee_demographics": ("census_cubes", ["year"], S.AGE_SEX_SILVER, cubes.CENSUS_LATEST),
    "bpe": ("amenity_cubes", ["year"], S.AMENITY_SILVER, cubes.AMENITY_LATEST),
}


def _cube_frame(src: SourceTables, table: str, vintage: int | None) -> DataFrame:
    docs = src.read(CUBE_TABLES[table][0])
    if table == "insee":
        ref = cubes.commune_referential(src.read("commune_registry") if src.exists("commune_registry") else None,
                                        src.read("census_cubes"))
        return cubes.census_population(docs, ref, vintage)
    if table == "filosofi":
        return cubes.income_median(docs, vintage)
    if table == "insee_demographics":
        return cubes.age_sex_cells(docs, vintage)
    return cubes.facility_counts(docs, vintage)


def write_cube_silver(wh: Warehouse, src: SourceTables, table: str, year: int | None) -> int:
    """Clean one cube at the vintage capped from ``year`` (every vintage when None); replace those vintages.

    Returns the rows written for that vintage (for all vintages when None).
    """
    _, parts, schema, latest = CUBE_TABLES[table]
    vintage = None if year is None else cubes.capped_vintage(year, latest)
    wh.write_silver(_cube_frame(src, table, vintage), table, parts)
    written = wh.read_silver(table, schema)
    return (written if vintage is None else written.filter(F.col("year") == vintage)).count()


def build_cube_silvers(wh: Warehouse, src: SourceTables, year: int | None) -> dict[str, int]:
    """Clean the census, income, age and amenity cubes at the vintages capped from ``year``.

    Only the vintages written are replaced.  ``year=None`` cleans every
    vintage found (the first load), still one job per table.
    """
    return {table: write_cube_silver(wh, src, table, year) for table in CUBE_TABLES}


def build_stations_silver(wh: Warehouse, src: SourceTables) -> int:
    df = stations.stations_silver(src.read("station_records"), src.read("station_traffic"))
    wh.write_silver(df, "sncf_gares")
    return wh.read_silver("sncf_gares", S.STATIONS_SILVER).count()


# ---- Gold jobs ----------------------------------------------------------------------------


def housing_tables(wh: Warehouse) -> dict[str, DataFrame]:
    dvf = wh.read_silver("dvf", S.SALES_SILVER)
    insee = wh.read_silver("insee", S.CENSUS_SILVER)
    filo = wh.read_silver("filosofi", S.INCOME_SILVER)
    demo = wh.read_silver("insee_demographics", S.AGE_SEX_SILVER)
    return {
        "city_metrics": market.city_metrics(dvf, insee, filo),
        "arrondissement_metrics": market.district_metrics(dvf, insee, filo),
        "city_price_trend": market.monthly_trend(dvf),
        "housing_price_by_type": market.price_by_type(dvf),
        "commune_profile": demographics.demographic_profile(demo),
    }


def mobility_tables(wh: Warehouse) -> dict[str, DataFrame]:
    gares = stations.station_table(wh.read_silver("sncf_gares", S.STATIONS_SILVER))
    dvf = wh.read_silver("dvf", S.SALES_SILVER)
    return {"gares": gares, "commune_transport": transport.commune_transport(gares, dvf)}


def services_tables(wh: Warehouse) -> dict[str, DataFrame]:
    return {"commune_equipements": amenities.amenity_pivot(wh.read_silver("bpe", S.AMENITY_SILVER))}


def initial_load(wh: Warehouse, src: SourceTables, ingested_at: dt.datetime | None = None) -> None:
    """First load: clean all raw sales and every cube vintage found in the sources."""
    write_raw_sales_silver(wh, src.read("property_mutations"))
    build_cube_silvers(wh, src, None)
    build_stations_silver(wh, src)
    # Written last: a first load stopped midway is redone whole on the next run.
    wh.spark.createDataFrame([(ingested_at or _now(),)], "finished_at timestamp").write.mode("overwrite") \
        .json(wh.path("_first_load"))


def monthly_refresh(spark: SparkSession, source_dir: str, warehouse_root: str, year: int = 2024,
                    departements: list[str] | None = None, checked_at: dt.datetime | None = None,
                    min_rows: int | None = None, strict: bool = False, overwrite: bool = False) -> DataFrame:
    """The monthly run for ``year``: land pending files, clean, build, gate and publish; rows per table.

    ``overwrite`` lands files again that are there already.  One critical failure, in the cleaned sales or in any
    built table, keeps every published table as it was; ``strict`` then also fails the run.
    """
    src = SourceTables(spark, source_dir)
    wh = Warehouse(spark, warehouse_root)
    checked_at = checked_at or _now()
    land_pending_sales(wh, src, [year], departements, overwrite)
    counts = [("dvf", build_sales_silver(wh, year, departements))]
    cube_counts = build_cube_silvers(wh, src, year)
    counts += [(t, cube_counts[t]) for t in ("insee", "filosofi", "insee_demographics", "bpe")]
    counts.append(("sncf_gares", build_stations_silver(wh, src)))
    built = housing_tables(wh) | mobility_tables(wh) | services_tables(wh)
    counts += gate_and_publish(wh, built, checked_at, min_rows, strict, with_sales=True)
    return _counts(spark, counts)
