"""Published tables in versions: rows set apart, gates, one switch for all tables, kept definitions."""

import datetime as dt

from terroir.plans.release import KEYS, Releases


def test_a_version_becomes_current_as_a_whole(spark, tmp_path):
    releases = Releases(spark, str(tmp_path))
    assert releases.version() is None and releases.tables() == {}

    def stage(version, name, rows):
        table = spark.createDataFrame(rows, "code_uic string, n long") if rows else spark.createDataFrame([], "code_uic string, n long")
        return {name: releases.stage(version, name, table, KEYS["gares"])}

    releases.release(1, stage(1, "gares", [("a", 1), (None, 2)]) | stage(1, "other", [("x", 1)]))
    assert [tuple(r) for r in releases.read("gares").collect()] == [("a", 1)]
    assert [tuple(r) for r in releases.read("gares", apart=True).collect()] == [(None, 2)]
    # stopped before the switch: the old tables stay whole, and the next run takes a new version
    stage(releases.next_version(), "gares", [("b", 1)])
    assert releases.version() == 1 and releases.read("gares").first().code_uic == "a" and releases.next_version() == 3
    releases.release(3, stage(3, "gares", []))
    assert releases.read("gares").count() == 0 and releases.read("other").count() == 1


def test_a_reload_keeps_the_definition(spark, tmp_path):
    releases = Releases(spark, str(tmp_path))
    releases.release(1, {"gares": releases.stage(1, "gares", spark.createDataFrame([("a", 1)], "code_uic string, n int"), ["code_uic"])})
    changed = spark.createDataFrame([(7, "b", "more")], "n long, code_uic string, added string")
    releases.release(2, {"gares": releases.stage(2, "gares", changed, ["code_uic"])})
    assert releases.read("gares").dtypes == [("code_uic", "string"), ("n", "int")] and releases.read("gares").first() == ("b", 7)


def test_incomplete_rows_are_neither_gated_nor_published(spark, tmp_path):
    from terroir.plans import refresh
    from terroir.plans.warehouse import Warehouse

    wh = Warehouse(spark, str(tmp_path))
    transport = "code_commune string, desserte_class string, distance_gare_km double"
    publish = lambda rows: refresh.publish_together(wh, {"commune_transport": spark.createDataFrame(rows, transport)}, dt.datetime(2024, 1, 1), 1)
    done = publish([("44001", "Desservie", 0.0), (None, "Non desservie", None)])
    assert done.released and (done.built, done.apart) == ({"commune_transport": 2}, {"commune_transport": 1})
    # one bad code keeps every earlier row
    done = publish([("44002", "Desservie", 0.0), ("bad", "Desservie", 0.0)])
    assert done.failed == ["gold_mobility"] and wh.read_gold("commune_transport").first().code_commune == "44001"
