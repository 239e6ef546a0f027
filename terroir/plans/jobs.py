"""Job-style queries: refreshes, quality gates and exports over a folder of source tables.

Jobs write into a warehouse folder under the cluster's shared checkpoint
folder (one per source folder), or into a folder given by the caller.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terroir.operators import cubes, quality, retention
from terroir.plans import landed_statistics, layers, refresh
from terroir.plans.warehouse import Warehouse
from terroir.plans.workspace import CODE_TAG, Workspace
from terroir.session import shared_root
from terroir.sources.declared import SourceSpec, declared_source
from terroir.sources.schemas import SALES_SILVER
from terroir.sources.tables import SourceTables
from terroir.streaming.landed_sales import refresh_landed_sales


def default_warehouse(spark: SparkSession, source_dir: str) -> str:
    """One warehouse per source folder under the shared checkpoint folder; a restarted application goes on with it."""
    digest = hashlib.sha1(f"{os.path.abspath(source_dir)}|{CODE_TAG}".encode()).hexdigest()[:16]
    return f"{shared_root(spark)}/terroir-warehouse/{digest}"


def _prepared(spark: SparkSession, source_dir: str, warehouse_root: str | None) -> tuple[Warehouse, SourceTables]:
    """A warehouse whose Silver tables exist (first load done once)."""
    wh = Warehouse(spark, warehouse_root or default_warehouse(spark, source_dir))
    src = SourceTables(spark, source_dir)
    if not wh.has("_first_load"):
        refresh.initial_load(wh, src)
    return wh, src


def housing_gold_refresh(spark: SparkSession, source_dir: str, warehouse_root: str | None = None,
                         checked_at: dt.datetime | None = None, min_rows: int | None = None) -> DataFrame:
    """Rebuild the five housing Gold tables from the cleaned tables, gate, publish; rows per table."""
    wh, _ = _prepared(spark, source_dir, warehouse_root)
    counts = refresh.gate_and_publish(wh, refresh.housing_tables(wh), checked_at or refresh._now(), min_rows)
    return refresh._counts(spark, counts)


def mobility_gold_refresh(spark: SparkSession, source_dir: str, warehouse_root: str | None = None,
                          checked_at: dt.datetime | None = None) -> DataFrame:
    """Clean stations (whole table), rebuild and publish the station and rail-access tables."""
    wh, src = _prepared(spark, source_dir, warehouse_root)
    counts = [("sncf_gares", refresh.build_stations_silver(wh, src))]
    counts += refresh.gate_and_publish(wh, refresh.mobility_tables(wh), checked_at or refresh._now())
    return refresh._counts(spark, counts)


def services_gold_refresh(spark: SparkSession, source_dir: str, requested_year: int = 2024,
                          warehouse_root: str | None = None, checked_at: dt.datetime | None = None) -> DataFrame:
    """Clean the amenity cube for the requested vintage, rebuild and publish the commune amenity table."""
    wh, src = _prepared(spark, source_dir, warehouse_root)
    vintage = cubes.capped_vintage(requested_year, cubes.AMENITY_LATEST)
    wh.write_silver(cubes.facility_counts(src.read("amenity_cubes"), vintage), "bpe", ["year"])
    from terroir.sources.schemas import AMENITY_SILVER
    n_bpe = wh.read_silver("bpe", AMENITY_SILVER).filter(F.col("year") == vintage).count()
    counts = [("bpe", n_bpe)] + refresh.gate_and_publish(wh, refresh.services_tables(wh), checked_at or refresh._now())
    return refresh._counts(spark, counts)


def monthly_refresh_run(spark: SparkSession, source_dir: str, year: int = 2024, departements: list[str] | None = None,
                        warehouse_root: str | None = None, checked_at: dt.datetime | None = None,
                        overwrite: bool = False, fail_on_critical: bool = False, min_rows: int | None = None) -> DataFrame:
    """The monthly refresh for a year (the manual first load uses 2024) on an already loaded warehouse."""
    wh, _ = _prepared(spark, source_dir, warehouse_root)
    return refresh.monthly_refresh(spark, source_dir, wh.root, year, departements, checked_at, min_rows,
                                   strict=fail_on_critical, overwrite=overwrite)


# ---- quality gates ------------------------------------------------------------------------


def sales_quality_gate(spark: SparkSession, source_dir: str, min_rows: int = 1000, fail_on_critical: bool = False,
                       warehouse_root: str | None = None, checked_at: dt.datetime | None = None,
                       source: SourceSpec | None = None) -> DataFrame:
    """The seven shipped rules on the cleaned sales table, in one pass; the report is stored as JSON.

    ``source`` declares where that table is, by default the cleaned sales of ``source_dir`` in Parquet.
    With ``fail_on_critical`` the run raises :class:`QualityGateFailed` on a
    critical failure (as the refresh jobs do before publishing).
    """
    if source is None:
        ws = Workspace.of(spark, source_dir)
        layers.sales_silver(ws)
        source = SourceSpec(path=ws.path("silver", "dvf"), schema=SALES_SILVER)
    table = declared_source(spark, source)
    results = quality.evaluated(quality.evaluate(table, quality.sales_rules(min_rows)))
    wh = Warehouse(spark, warehouse_root or default_warehouse(spark, source_dir))
    wh.store_report(results, "dvf_silver", checked_at or refresh._now())
    if fail_on_critical:
        quality.enforce(results, "dvf_silver")
    return results.select("rule_order", "name", "type", "severity", "passed", "observed", "threshold", "status")


def gold_quality_gates(spark: SparkSession, source_dir: str, min_rows: int | None = None,
                       warehouse_root: str | None = None, checked_at: dt.datetime | None = None) -> DataFrame:
    """The shipped suites of the four gated Gold tables, one JSON report per table."""
    ws = Workspace.of(spark, source_dir)
    tables = [
        ("gold_city_metrics", layers.city_metrics(ws), quality.city_metrics_rules),
        ("gold_demographics", layers.demographic_profile(ws), quality.demographics_rules),
        ("gold_mobility", layers.commune_transport(ws), quality.transport_rules),
        ("gold_services", layers.commune_equipment(ws), quality.equipment_rules),
    ]
    wh = Warehouse(spark, warehouse_root or default_warehouse(spark, source_dir))
    checked_at = checked_at or refresh._now()
    out = None
    for dataset, df, suite in tables:
        results = quality.evaluated(quality.evaluate(df, suite() if min_rows is None else suite(min_rows=min_rows)))
        wh.store_report(results, dataset, checked_at)
        part = results.select(F.lit(dataset).alias("dataset"), "rule_order", "type", "severity", "passed",
                              "observed", "threshold", "status")
        out = part if out is None else out.unionByName(part)
    return out


def sales_incremental_refresh(spark: SparkSession, source_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Land the raw sale files that are new or have changed, let the streaming refresh consume them, return the table.

    The stream's checkpoint and the cleaned table live in the warehouse, so a
    second call (or a restart after a stop) only processes new arrivals.
    """
    from terroir.streaming.sales_stream import read_cleaned_sales, start_sales_stream

    wh = Warehouse(spark, warehouse_root or default_warehouse(spark, source_dir))
    src = SourceTables(spark, source_dir)
    raw = src.read("property_mutations")
    wh.land_sales(raw, wh.changed_sales(raw), refresh._now())
    # The stream upserts into the same cleaned table as the batch jobs: both replace whole source files.
    query = start_sales_stream(spark, wh.path("bronze", "dvf"), wh.path("silver", "dvf"), wh.path("_streams", "dvf"))
    query.awaitTermination()
    return read_cleaned_sales(spark, wh.path("silver", "dvf"))


def landed_sales_refresh(spark: SparkSession, source_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Take in the sale files that have arrived in the landing folder, and return the cleaned sales of all its files."""
    root = warehouse_root or default_warehouse(spark, source_dir)
    return refresh_landed_sales(spark, SourceTables(spark, source_dir).path("landing_objects"), f"{root}/landed_sales").sales()


def retention_purge(spark: SparkSession, source_dir: str, as_of: dt.datetime = dt.datetime(2026, 1, 1),
                    warehouse_root: str | None = None) -> DataFrame:
    """Write the file manifest and the report table without what is past its keeping time, and return that.

    The two tables go to ``retention`` in the warehouse, which can be the source folder of the next run.
    """
    wh, src = _warehouse(spark, source_dir, warehouse_root)
    landed, reports = src.read("landed_files"), src.read("quality_reports")
    due = wh.stage(retention.due_objects(landed, reports, as_of), "retention_due")
    for name, table, key, layer in (("landed_files", landed, "uri", "bronze"), ("quality_reports", reports, "object_key", "quality_reports")):
        gone = due.filter(F.col("layer") == layer).select(F.col("object_key").alias(key))
        table.join(gone, key, "left_anti").select(*table.columns).write.mode("overwrite").parquet(wh.path("retention", f"{name}.parquet"))
    return due


def _landed_warehouse(spark: SparkSession, source_dir: str, warehouse_root: str | None) -> Warehouse:
    """A warehouse with the statistics of the landing folder, apart from tables cleaned from other sources."""
    wh = Warehouse(spark, f"{warehouse_root or default_warehouse(spark, source_dir)}/landed")
    src = SourceTables(spark, source_dir)
    landed_statistics.build(wh, src.read("landing_objects"), src.read("commune_registry"))
    return wh


def landed_statistics_refresh(spark: SparkSession, source_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Clean the census, income, amenity and station documents of the landing folder, every vintage; one row per value."""
    return landed_statistics.cleaned_values(_landed_warehouse(spark, source_dir, warehouse_root))


def landed_gold_release(spark: SparkSession, source_dir: str, warehouse_root: str | None = None, min_rows: int = 1,
                        checked_at: dt.datetime | None = None) -> DataFrame:
    """Build all eight published tables from the landing folder and release them as one version, unless a gate fails.

    Query functions serve the released tables when given ``<warehouse_root>/landed`` as their source folder.
    """
    wh = _landed_warehouse(spark, source_dir, warehouse_root)
    landed_sales_refresh(spark, source_dir, warehouse_root).write.mode("overwrite").parquet(wh.path("silver", "dvf"))
    built = refresh.housing_tables(wh) | refresh.mobility_tables(wh) | refresh.services_tables(wh)
    done = refresh.publish_together(wh, built, checked_at or refresh._now(), min_rows)
    rows = [(name, n, done.apart[name], done.released) for name, n in done.built.items()]
    return spark.createDataFrame(rows, "table_name string, n_built bigint, n_apart bigint, released boolean")


def city_feed_export(spark: SparkSession, source_dir: str, sort: str = "prix_m2_median", order: str = "desc",
                     warehouse_root: str | None = None) -> DataFrame:
    """Write the enriched commune table as JSON lines (nulls kept) and return the numbered objects."""
    from terroir.operators.exports import city_feed

    feed = city_feed(layers.enriched_cities(Workspace.of(spark, source_dir)), sort, order)
    wh = Warehouse(spark, warehouse_root or default_warehouse(spark, source_dir))
    staged = wh.stage(feed, "city_feed_export")
    staged.orderBy("position").select("json").write.mode("overwrite").text(wh.path("exports", "city_feed"))
    return staged


def district_comparison(spark: SparkSession, source_dir: str, departement: str = "75", query: str | None = None,
                        sort: str = "prix_m2_median", order: str = "desc") -> DataFrame:
    from terroir.operators import exports

    return exports.district_comparison(layers.district_metrics(Workspace.of(spark, source_dir)), departement, query,
                                       sort, order)


def comparison_csv_export(spark: SparkSession, source_dir: str, departement: str = "75", query: str | None = None,
                          sort: str = "prix_m2_median", order: str = "desc",
                          warehouse_root: str | None = None) -> DataFrame:
    """Write the comparison table as one semicolon CSV file with a byte order mark; return its lines."""
    from terroir.operators import exports

    table = exports.district_comparison(layers.district_metrics(Workspace.of(spark, source_dir)), departement,
                                        query, sort, order)
    lines = exports.comparison_csv_lines(table)
    wh = Warehouse(spark, warehouse_root or default_warehouse(spark, source_dir))
    staged = wh.stage(lines, "comparison_csv_lines")
    text = staged.orderBy("line_no").select(
        F.when(F.col("line_no") == 0, F.concat(F.lit("\ufeff"), F.col("line"))).otherwise(F.col("line")).alias("value"))
    text.coalesce(1).write.mode("overwrite").option("lineSep", "\n").text(wh.path("exports", "district_comparison_csv"))
    return staged


# ---- Silver jobs ---------------------------------------------------------------------------


def _warehouse(spark: SparkSession, source_dir: str, warehouse_root: str | None) -> tuple[Warehouse, SourceTables]:
    return Warehouse(spark, warehouse_root or default_warehouse(spark, source_dir)), SourceTables(spark, source_dir)


def sales_silver_build(spark: SparkSession, source_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Clean all raw sale rows into the cleaned sales table (partitioned by sale year and department).

    Only the partitions written are replaced, so a rerun is idempotent;
    input and output row counts are observed during the write and logged.
    """
    wh, src = _warehouse(spark, source_dir, warehouse_root)
    refresh.write_raw_sales_silver(wh, src.read("property_mutations"))
    return wh.read_silver("dvf", SALES_SILVER)


def _cube_job(spark, source_dir, warehouse_root, table, requested_year):
    wh, src = _warehouse(spark, source_dir, warehouse_root)
    refresh.write_cube_silver(wh, src, table, requested_year)
    _, _, schema, latest = refresh.CUBE_TABLES[table]
    return wh.read_silver(table, schema).filter(F.col("year") == cubes.capped_vintage(requested_year, latest))


def census_population_silver(spark: SparkSession, source_dir: str, requested_year: int = 2022,
                             warehouse_root: str | None = None) -> DataFrame:
    """Total population per commune or district for the census vintage read (capped at 2022)."""
    return _cube_job(spark, source_dir, warehouse_root, "insee", requested_year)


def income_silver(spark: SparkSession, source_dir: str, requested_year: int = 2023,
                  warehouse_root: str | None = None) -> DataFrame:
    """Median standard of living per commune or district for the income vintage read (capped at 2023)."""
    return _cube_job(spark, source_dir, warehouse_root, "filosofi", requested_year)


def age_sex_silver(spark: SparkSession, source_dir: str, requested_year: int = 2022,
                   warehouse_root: str | None = None) -> DataFrame:
    """Population cells per commune, sex and disjoint age band for the census vintage read."""
    return _cube_job(spark, source_dir, warehouse_root, "insee_demographics", requested_year)


def amenity_counts_silver(spark: SparkSession, source_dir: str, requested_year: int = 2024,
                          warehouse_root: str | None = None) -> DataFrame:
    """Facility counts per commune or district and leaf type for the amenity vintage read (capped at 2024)."""
    return _cube_job(spark, source_dir, warehouse_root, "bpe", requested_year)


def stations_silver(spark: SparkSession, source_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """One cleaned row per station primary code with its latest traffic; the table is overwritten whole."""
    from terroir.sources.schemas import STATIONS_SILVER

    wh, src = _warehouse(spark, source_dir, warehouse_root)
    refresh.build_stations_silver(wh, src)
    return wh.read_silver("sncf_gares", STATIONS_SILVER)
