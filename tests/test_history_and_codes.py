"""Changes in the report history, retention, unknown commune codes and buyer profiles, against plain versions on small rows."""

import datetime as dt
import json

import numpy as np
import pytest

from terroir.operators import catalogue, quality, reconciliation, retention
from terroir.plans import jobs
from terroir.sources import schemas as S


def test_verdict_changes_equal_a_walk_through_the_reports(spark):
    dice = np.random.default_rng(4)
    check = lambda name, passed: {"name": name, "type": "range", "severity": "critical", "passed": passed}
    rows = []
    for i in range(120):
        checks = [check(n, [True, False, None][dice.choice(3, p=[0.5, 0.4, 0.1])]) for n in ("a", "b", "a", None) if dice.random() < 0.6]
        when = dt.datetime(2023, 1, 1) + dt.timedelta(days=int(dice.integers(400)))
        rows.append((f"key{i:03}", ["dvf", "dvf_silver", "gold"][dice.integers(3)], when, 1, checks))
    expected, last = set(), {}
    for key, dataset, when, _, checks in sorted(rows, key=lambda r: (r[2], r[0])):
        dataset = "dvf_silver" if dataset == "dvf" else dataset
        for name in {c["name"] for c in checks if c["name"] and c["passed"] is not None}:
            passed = all(c["passed"] for c in checks if c["name"] == name and c["passed"] is not None)
            before = last.get((dataset, name))
            if before and before[0] != passed:
                expected.add((dataset, name, key, when, before[1], "recovered" if passed else "regressed"))
            last[dataset, name] = (passed, when)
    table = spark.createDataFrame(rows + rows[:9], S.QUALITY_REPORTS).repartition(5)
    assert {tuple(r) for r in quality.verdict_changes(table).collect()} == expected and len(expected) > 20


def test_retention_and_a_second_run(spark, tmp_path):
    as_of = dt.datetime(2026, 1, 1)
    ago = lambda **t: as_of - dt.timedelta(**t)
    file = lambda uri, when, size=1: (uri, "dvf", 2021, "44", size, "x", when, None)
    landed = [file("old", ago(days=900)), file("old", ago(days=800), 7), file("old", ago(days=800), 9), file("again", ago(days=900)),
              file("again", ago(days=10)), file("edge", ago(days=730)), file("past", ago(days=730, microseconds=1))]
    reports = [("r1", "dvf", ago(days=181), 1, []), ("r1", "dvf", ago(days=181), 1, []), ("r2", "dvf", ago(days=180), 1, [])]
    source = tmp_path / "source"
    spark.createDataFrame(landed, S.LANDED_FILES).write.parquet(str(source / "landed_files.parquet"))
    spark.createDataFrame(reports, S.QUALITY_REPORTS).write.parquet(str(source / "quality_reports.parquet"))
    due = {r.object_key: (r.layer, r.age_days, r.size_bytes) for r in jobs.retention_purge(spark, str(source), as_of, str(tmp_path / "wh")).collect()}
    assert due == {"old": ("bronze", 800, 9), "past": ("bronze", 730, 1), "r1": ("quality_reports", 181, None)}
    kept = tmp_path / "wh" / "retention"
    read = lambda folder: [sorted(map(str, spark.read.parquet(str(folder / f"{t}.parquet")).collect())) for t in ("landed_files", "quality_reports")]
    assert [len(t) for t in read(kept)] == [3, 1]
    assert jobs.retention_purge(spark, str(kept), as_of, str(tmp_path / "second")).count() == 0
    assert read(tmp_path / "second" / "retention") == read(kept)
    assert retention.KEPT_DAYS["bronze"] == 730


def test_unknown_codes(spark):
    registry = spark.createDataFrame([("01001", "A", "01", "84"), ("2A004", "B", "2A", "94")], S.COMMUNE_REGISTRY)
    codes = ["1001", "01001", "99999", "99999", None, "2a004"]
    sales = spark.createDataFrame([(c,) for c in codes], "code_commune string")
    stations = spark.createDataFrame([("2A004",)], "codeinsee string")
    observation = lambda geo: {"dimensions": {"GEO": geo}}
    areas = ["2022-COM-1001", "2022-ARM-75101", "2022-DEP-44", None]
    cubes = spark.createDataFrame([("insee", 2022, "01", None, [observation(g) for g in areas]), ("insee", 2022, "02", None, None)], S.CENSUS_CUBE)
    feature = lambda code: {"type": "Feature", "properties": {"code": code}, "geometry": None}
    boundaries = spark.createDataFrame([("01", json.dumps({"type": "FeatureCollection", "features": [feature("01001"), feature(None)]}))], S.BOUNDARY_FILES)
    found = {tuple(r) for r in reconciliation.unknown_codes(registry, sales, {"census_cubes": cubes}, stations, boundaries).collect()}
    assert found == {
        ("property_mutations", "99999", 2, 100 * 2 / 6), ("property_mutations", None, 1, 100 / 6), ("property_mutations", "2a004", 1, 100 / 6),
        ("census_cubes", "75101", 1, 50.0), ("boundary_files", None, 1, 50.0),
    }


COMMUNES = ("code_commune string, prix_m2_median double, affordability_class string, desserte_class string, distance_gare_km double, "
            "niveau_equipement string, pct_moins25 double, pct_25_64 double")


@pytest.fixture(scope="module")
def communes(spark):
    rows = [(f"{i:05}", None if i % 7 == 0 else 1000.0 + 37 * (i % 50), ["Abordable", "Tendu", None][i % 3], ["Hub majeur", "Desservie", None][i % 3],
             float(i % 40), ["Équipée", "Très équipée"][i % 2], 20.0 + i % 9, 45.0 + i % 5) for i in range(200)]
    return spark.createDataFrame(rows, COMMUNES)


@pytest.fixture(scope="module")
def one_profile(spark):
    wish = dict(profile_id=1, weight_budget=60, weight_transport=50, weight_services=40, weight_youth=30)
    return spark.createDataFrame([wish], S.BUYER_PROFILES)


def test_completeness_names_the_emptiest_column(spark):
    table = spark.createDataFrame([(None, None, 1), ("a", None, None), ("b", "c", None)], "x string, y string, z int")
    rules = [quality.Rule("r", "completeness", ("x", "y", "z")), quality.Rule("r", "completeness", ("x",)), quality.Rule("r", "odd")]
    assert [r.detail for r in quality.evaluate(table, rules).orderBy("rule_order").collect()] == ["y", "x", "unknown rule type: odd"]


def test_column_profile(spark):
    table = spark.createDataFrame([("é", 1, None), ("E ", -3, None), (None, 1, None)], "t string, n int, d date")
    found = {r.column_name: tuple(r)[2:] for r in catalogue.column_profile(table, "x").collect()}
    assert found == {"t": (3, 1, 2, None, None, None, 1, 2), "n": (3, 0, 2, -3.0, 1.0, -1 / 3, None, None), "d": (3, 3, 0, None, None, None, None, None)}
    assert [tuple(r)[2:5] for r in catalogue.column_profile(table.limit(0), "x").collect()] == [(0, 0, 0)] * 3
