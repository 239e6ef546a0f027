"""Jobs: landing round trip, streaming refresh, rerun safety and gating before publication."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from terroir.operators.sales import clean_sales
from terroir.plans import refresh
from terroir.plans.warehouse import Warehouse
from terroir.sources import schemas as S
from terroir.sources.bronze import sales_csv_scan
from terroir.sources.tables import SourceTables
from terroir.streaming.sales_stream import read_cleaned_sales, start_sales_stream

STAMP = dt.datetime(2025, 1, 1, 12, 0, 0)


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_landing_round_trip_keeps_every_text_value(spark, small, tmp_path):
    src = SourceTables(spark, small)
    wh = Warehouse(spark, str(tmp_path))
    refresh.land_pending_sales(wh, src, [2021, 2022, 2023, 2024, 2025], None, ingested_at=STAMP)
    raw = src.read("property_mutations")
    landed = sales_csv_scan(spark, wh.path("bronze", "dvf")).select(*raw.columns)
    assert landed.exceptAll(raw).count() == 0 and raw.exceptAll(landed).count() == 0
    manifest = spark.read.parquet(wh.path("bronze", "_manifest"))
    assert manifest.filter(F.length("sha256") != 64).count() == 0
    assert manifest.select("year", "departement").distinct().count() == raw.select("year", "departement").distinct().count()
    # nothing is pending any more, so a second landing writes nothing new
    before = manifest.count()
    refresh.land_pending_sales(wh, src, [2021, 2022, 2023, 2024, 2025], None, ingested_at=STAMP)
    assert spark.read.parquet(wh.path("bronze", "_manifest")).count() == before


def test_streaming_refresh_over_several_batches_and_a_corrected_file(spark, small, tmp_path):
    src = SourceTables(spark, small)
    wh = Warehouse(spark, str(tmp_path))
    raw = src.read("property_mutations")
    years = [2021, 2022, 2023, 2024, 2025]
    refresh.land_pending_sales(wh, src, years[:2], None, ingested_at=STAMP)
    q = start_sales_stream(spark, wh.path("bronze", "dvf"), wh.path("silver"), wh.path("ckpt"), max_files_per_trigger=3)
    q.awaitTermination()
    refresh.land_pending_sales(wh, src, years[2:], None, ingested_at=STAMP)
    q = start_sales_stream(spark, wh.path("bronze", "dvf"), wh.path("silver"), wh.path("ckpt"), max_files_per_trigger=5)
    q.awaitTermination()
    got = read_cleaned_sales(spark, wh.path("silver"))
    want = clean_sales(raw)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    # a corrected copy of one file (one sale's price changed) replaces the earlier rows of that file
    key = got.join(raw.select("id_mutation", "year", "departement"), "id_mutation").select(
        "id_mutation", F.col("departement").alias("d"), raw["year"].alias("y")).first()
    corrected = raw.withColumn("valeur_fonciere", F.when(F.col("id_mutation") == key.id_mutation, F.lit("123456"))
                               .otherwise(F.col("valeur_fonciere")))
    one_key = spark.createDataFrame([(int(key.y), key.d)], "year int, departement string")
    wh.land_sales(corrected, one_key, STAMP)
    q = start_sales_stream(spark, wh.path("bronze", "dvf"), wh.path("silver"), wh.path("ckpt"))
    q.awaitTermination()
    got = read_cleaned_sales(spark, wh.path("silver"))
    want = clean_sales(corrected)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def _clean_source(spark, small, folder):
    """A copy of the small tables whose sales all have a code and a parsable date."""
    src = SourceTables(spark, small)
    for name in ["commune_registry", "census_cubes", "income_cubes", "amenity_cubes", "station_records",
                 "station_traffic"]:
        src.read(name).write.parquet(f"{folder}/{name}.parquet")
    sales = src.read("property_mutations").filter(
        F.col("code_commune").isNotNull() & F.try_to_date("date_mutation", "yyyy-MM-dd").isNotNull()
        & F.col("code_commune").rlike("^[0-9AB]{4,5}$"))
    sales.write.parquet(f"{folder}/property_mutations.parquet")
    return folder


def test_monthly_refresh_is_rerun_safe_and_gates_before_publishing(spark, small, tmp_path):
    root = str(tmp_path / "lake")
    wh = Warehouse(spark, root)
    src = SourceTables(spark, small)
    refresh.initial_load(wh, src, ingested_at=STAMP)
    first = sorted(refresh.monthly_refresh(spark, small, root, 2024, checked_at=STAMP).collect())
    silver1 = wh.read_silver("dvf", S.SALES_SILVER)
    snapshot = silver1.collect()
    second = sorted(refresh.monthly_refresh(spark, small, root, 2024, checked_at=STAMP).collect())
    assert first == second
    assert sorted(wh.read_silver("dvf", S.SALES_SILVER).collect()) == sorted(snapshot)
    assert sorted(snapshot) == sorted(clean_sales(src.read("property_mutations")).collect())
    # the shipped volume minimums exceed this data: gates fail and nothing is published
    assert "city_metrics" not in wh.releases.tables()
    reports = wh.reports()
    assert reports.filter(F.col("dataset") == "gold_city_metrics").count() >= 1


def test_refresh_publishes_when_gates_pass(spark, small, tmp_path):
    folder = _clean_source(spark, small, str(tmp_path / "src"))
    root = str(tmp_path / "lake")
    wh = Warehouse(spark, root)
    src = SourceTables(spark, folder)
    refresh.initial_load(wh, src, ingested_at=STAMP)
    counts = dict(refresh.gate_and_publish(wh, refresh.housing_tables(wh), STAMP, min_rows=1))
    assert "city_metrics" in wh.releases.tables()
    assert wh.read_gold("city_metrics").count() == counts["city_metrics"]
    assert wh.read_gold("commune_profile").count() == counts["commune_profile"]


def test_monthly_refresh_after_a_stop_equals_a_clean_run(spark, small, tmp_path):
    src = SourceTables(spark, small)
    clean_root, stopped_root = str(tmp_path / "clean"), str(tmp_path / "stopped")
    for root in (clean_root, stopped_root):
        refresh.initial_load(Warehouse(spark, root), src, ingested_at=STAMP)
    clean = sorted(refresh.monthly_refresh(spark, small, clean_root, 2024, checked_at=STAMP).collect())
    # the stopped run got as far as cleaning the sales of the year, then stopped
    stopped = Warehouse(spark, stopped_root)
    refresh.land_pending_sales(stopped, src, [2024], None, ingested_at=STAMP)
    refresh.build_sales_silver(stopped, 2024)
    resumed = sorted(refresh.monthly_refresh(spark, small, stopped_root, 2024, checked_at=STAMP).collect())
    assert resumed == clean
    for table, schema in (("dvf", S.SALES_SILVER), ("insee", S.CENSUS_SILVER), ("bpe", S.AMENITY_SILVER)):
        a = Warehouse(spark, clean_root).read_silver(table, schema)
        b = stopped.read_silver(table, schema)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_gold_refresh_after_single_vintage_silver_jobs_uses_every_vintage(spark, small, tmp_path):
    from terroir.plans import jobs, queries

    root = str(tmp_path / "lake")
    jobs.census_population_silver(spark, small, warehouse_root=root).count()
    jobs.income_silver(spark, small, warehouse_root=root).count()
    jobs.housing_gold_refresh(spark, small, warehouse_root=root, checked_at=STAMP, min_rows=1).collect()
    releases = Warehouse(spark, root).releases
    built = releases.read("city_metrics").union(releases.read("city_metrics", apart=True))
    want = queries.city_metrics(spark, small)
    assert built.exceptAll(want).count() == 0 and want.exceptAll(built).count() == 0


def test_monthly_run_reports_the_per_table_row_counts(spark, small, tmp_path):
    from terroir.operators.sales import clean_sales
    from terroir.plans import jobs, queries

    counts = dict(jobs.monthly_refresh_run(spark, small, 2024, warehouse_root=str(tmp_path / "lake"),
                                           checked_at=STAMP).collect())
    raw = SourceTables(spark, small).read("property_mutations")
    assert counts["dvf"] == clean_sales(raw.filter(F.col("year") == "2024")).count()
    per_query = {
        "insee": jobs.census_population_silver(spark, small, warehouse_root=str(tmp_path / "a")),
        "filosofi": jobs.income_silver(spark, small, warehouse_root=str(tmp_path / "b")),
        "insee_demographics": jobs.age_sex_silver(spark, small, warehouse_root=str(tmp_path / "c")),
        "bpe": jobs.amenity_counts_silver(spark, small, warehouse_root=str(tmp_path / "d")),
        "sncf_gares": jobs.stations_silver(spark, small, warehouse_root=str(tmp_path / "e")),
        "city_metrics": queries.city_metrics(spark, small),
        "arrondissement_metrics": queries.district_metrics(spark, small),
        "city_price_trend": queries.monthly_price_trend(spark, small),
        "housing_price_by_type": queries.price_by_type(spark, small),
        "commune_profile": queries.demographic_profile(spark, small),
        "gares": queries.station_table(spark, small),
        "commune_transport": queries.commune_transport(spark, small),
        "commune_equipements": queries.commune_equipment(spark, small),
    }
    assert {k: counts[k] for k in per_query} == {k: df.count() for k, df in per_query.items()}
