"""Physical plans: queries stay in JVM expressions, and whole-table stages keep partial aggregation."""

import contextlib
import datetime as dt
import io
import os

import pytest

from terroir.plans import jobs, queries as q

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas")

QUERIES = [
    "sales_silver_build", "city_metrics", "district_metrics", "monthly_price_trend", "price_by_type",
    "demographic_profile", "commune_transport", "commune_equipment", "enriched_cities", "national_headline",
    "national_gap",
    
    "grid_clusters", "city_detail", "quality_checks", "sales_cleaning_yield",
]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.mark.parametrize("name", QUERIES)
def test_no_python_in_plan(spark, sf, name):
    plan = plan_text((getattr(q, name, None) or getattr(jobs, name))(spark, sf))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_city_metrics_aggregates_before_the_shuffle(spark, sf):
    from terroir.operators import market
    from terroir.plans import layers
    from terroir.plans.workspace import Workspace

    ws = Workspace.of(spark, sf)
    df = market.yearly_market(market.rollup_sales(layers.sales_silver(ws)))
    assert "partial_percentile_disc" in plan_text(df)


def test_cleaning_filter_reaches_the_scan(spark, sf):
    from terroir.operators.sales import clean_sales
    from terroir.sources.tables import SourceTables

    df = clean_sales(SourceTables(spark, sf).read("property_mutations"))
    assert "PushedFilters: [IsNotNull(nature_mutation), EqualTo(nature_mutation,Vente)" in plan_text(df)


def test_landing_sales_does_not_shuffle_them_to_find_the_listed_files(spark, sf, tmp_path, monkeypatch):
    from terroir.plans import warehouse
    from terroir.sources.tables import SourceTables

    contents, landed = warehouse._contents, []
    monkeypatch.setattr(warehouse, "_contents", lambda rows: landed.append(rows) or contents(rows))
    raw = SourceTables(spark, sf).read("property_mutations")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables too large to be sent by their size
    try:
        keys = raw.filter("year = '2024' and departement in ('13', '75')").select("year", "departement")
        assert warehouse.Warehouse(spark, str(tmp_path)).land_sales(raw, keys, dt.datetime(2025, 1, 1)) == 2
        assert "Exchange hashpartitioning" not in landed[0]._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
