"""Queries without reference SQL, checked against brute force, exact round trips or their own rules."""

import json
import math
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from terroir.functions.geo import mercator_x_value, mercator_y_value
from terroir.plans import jobs, layers, queries as q
from terroir.plans.workspace import Workspace


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


def test_grid_clusters_match_a_direct_computation(spark, data_root):
    sf = os.path.join(data_root, "sf0.1")
    zoom, s, w, n, e = 7, 44.0, -1.0, 49.0, 6.0
    got = sorted(tuple(r) for r in q.grid_clusters(spark, sf, zoom, s, w, n, e, selected="75056").collect())
    points = [r for r in q.enriched_cities(spark, sf).select("code_commune", "latitude", "longitude").collect()
              if r.latitude is not None and r.longitude is not None]
    assert len(points) > 400
    dh, dw = (n - s) * 0.25, (e - w) * 0.25
    x0, y0 = mercator_x_value(w, zoom), mercator_y_value(n, zoom)
    cells = defaultdict(list)
    leaves = []
    for p in points:
        if not (s - dh <= p.latitude <= n + dh and w - dw <= p.longitude <= e + dw):
            continue
        cx = math.floor((mercator_x_value(p.longitude, zoom) - x0) / 64)
        cy = math.floor((mercator_y_value(p.latitude, zoom) - y0) / 64)
        if p.code_commune == "75056":
            leaves.append(("leaf", cx, cy, p.code_commune, 1, p.latitude, p.longitude))
        else:
            cells[(cx, cy)].append(p)
    want = list(leaves)
    for (cx, cy), ps in cells.items():
        if len(ps) == 1:
            want.append(("leaf", cx, cy, ps[0].code_commune, 1, ps[0].latitude, ps[0].longitude))
        else:
            want.append(("cluster", cx, cy, None, len(ps), sum(p.latitude for p in ps) / len(ps),
                         sum(p.longitude for p in ps) / len(ps)))
    got, want = sorted(got, key=lambda t: t[:5]), sorted(want, key=lambda t: t[:5])
    assert [t[:5] for t in got] == [t[:5] for t in want]
    for g, x in zip(got, want):
        assert math.isclose(g[5], x[5], rel_tol=1e-12) and math.isclose(g[6], x[6], rel_tol=1e-12)


def test_grid_clusters_few_points_are_all_leaves(spark, sf):
    enriched = q.enriched_cities(spark, sf).limit(50)
    from terroir.operators.maps import grid_clusters
    out = grid_clusters(enriched.select("code_commune", "latitude", "longitude"), 5, 48.0, 2.0, 49.0, 3.0).collect()
    assert all(r.kind == "leaf" for r in out)
    assert len(out) == enriched.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).count()


def test_approx_medians_stay_within_the_rank_bound(spark, sf):
    ws = Workspace.of(spark, sf)
    sales = layers.sales_silver(ws).withColumn("code_commune", F.col("code_commune").substr(1, 2))
    from terroir.operators.market import approx_price_medians
    approx = {(r.code_commune, r.year): r for r in approx_price_medians(sales).collect()}
    values = defaultdict(list)
    for r in sales.select("code_commune", "year", "prix_m2").collect():
        values[(r.code_commune, r.year)].append(r.prix_m2)
    for key, vals in values.items():
        vals.sort()
        n = len(vals)
        target = math.ceil(n / 2)
        slack = n // 1000
        got = approx[key].prix_m2_median
        ranks = [i + 1 for i, v in enumerate(vals) if v == got]
        assert ranks and min(abs(r - target) for r in ranks) <= slack
        assert approx[key].nb_transactions == n


def test_city_feed_parses_back_to_the_enriched_rows(spark, sf):
    feed = jobs.city_feed_export(spark, sf).collect()
    enriched = {r.code_commune: r.asDict() for r in q.enriched_cities(spark, sf).collect()}
    assert sorted(r.position for r in feed) == list(range(1, len(enriched) + 1))
    for r in feed:
        obj = json.loads(r.json)
        assert list(obj) == list(enriched[r.code_commune])
        for k, v in enriched[r.code_commune].items():
            assert obj[k] == v or (isinstance(v, float) and math.isclose(obj[k], v))


def test_comparison_csv_lines_follow_the_format(spark, sf):
    lines = sorted(jobs.comparison_csv_export(spark, sf).collect())
    table = {r.position: r for r in jobs.district_comparison(spark, sf).collect()}
    assert lines[0].line.startswith("Arrondissement;Prix médian €/m²;")
    assert len(lines) == len(table) + 1
    for r in lines[1:]:
        row = table[r.line_no]
        cells = r.line.split(";")
        assert cells[0] == row.nom
        assert float(cells[1]) == row.prix_m2_median and not cells[1].endswith(".0")
        rank = {"Très abordable": "0", "Abordable": "1", "Tendu": "2", "Très tendu": "3"}
        assert cells[8] == ("" if row.affordability_class is None else rank.get(row.affordability_class, "99"))
