"""Comparables, price index, price model and location check against plain versions over small made-up sales."""

import datetime as dt
import json
import math
from collections import defaultdict

import numpy as np
import pytest

from terroir.operators import locations, price_index, price_model

SALE = ("id_mutation string, date_mutation date, year int, code_departement string, code_commune string, type_local string, "
        "surface_reelle_bati double, nombre_pieces_principales int, prix_m2 double, longitude double, latitude double")


def made_up_sales(n, seed, days=1400):
    """Random sales in six communes of two departments; some share a spot, some lack a date, code, position or rooms."""
    dice = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        commune = int(dice.integers(6))
        sold = None if dice.random() < 0.02 else dt.date(2022, 1, 1) + dt.timedelta(int(dice.integers(days)))
        crowded = dice.random() < 0.4
        place = (2.0, 48.0) if crowded else (2 + float(dice.normal()) * 0.03, 48 + float(dice.normal()) * 0.02)
        if dice.random() < 0.03:
            place = (None, 48.0)
        size = float(dice.integers(10, 200))
        price = round(float(1500 * (1 + commune) * (size / 60) ** -0.2 * math.exp(dice.normal() * 0.3)), 2)
        rows.append((f"m{i}", sold, sold and sold.year, f"d{commune // 3}", None if dice.random() < 0.03 else f"c{commune}",
                     str(dice.choice(["Maison", "Appartement"])), size, None if dice.random() < 0.1 else int(size // 25 + 1), price, *place))
    return rows


def kilometres(a, b):
    lon1, lat1, lon2, lat2 = map(math.radians, (*a, *b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(h))


def test_index_compares_strata_sold_in_both_quarters(spark):
    rows = [r for r in made_up_sales(150, 2, days=1000) if r[1] is None or r[1].month < 7 or r[3] == "d0"]
    found = {(r.code_departement, r.quarter_start): tuple(r)[2:] for r in price_index.mix_adjusted_index(spark.createDataFrame(rows, SALE)).collect()}
    expected = {}
    for series in ("d0", "d1", "FR"):
        quarters = defaultdict(lambda: defaultdict(list))
        for r in rows:
            if r[1] and r[4] and series in (r[3], "FR"):
                quarters[dt.date(r[1].year, (r[1].month - 1) // 3 * 3 + 1, 1)][r[4], r[5]].append(math.log(r[8]))
        before = {}
        for quarter, strata in sorted(quarters.items()):
            both = [(len(strata[s]) + len(before[s]), np.mean(strata[s]) - np.mean(before[s])) for s in strata if s in before]
            if both:
                value *= math.exp(sum(w * d for w, d in both) / sum(w for w, _ in both))
            else:
                base, value = quarter, 100.0
            expected[series, quarter] = (sum(map(len, strata.values())), len(both), base, pytest.approx(value))
            before = strata
    assert found == expected


def test_index_starts_anew_without_common_strata(spark):
    sale = lambda i, month, commune, price: (f"m{i}", dt.date(2024, month, 1), 2024, "d", commune, "Maison", 50.0, 2, price, None, None)
    rows = [sale(1, 1, "a", 1000.0), sale(2, 4, "a", 1100.0), sale(3, 7, "b", 9000.0), sale(4, 10, "b", 4500.0)]
    found = price_index.mix_adjusted_index(spark.createDataFrame(rows, SALE)).filter("code_departement = 'FR'").orderBy("quarter_start").collect()
    assert [(r.n_matched, r.base_start.month, round(r.index_value, 6)) for r in found] == [(0, 1, 100), (1, 1, 110), (0, 7, 100), (1, 7, 50)]


def test_model_beats_local_medians_and_sees_no_later_price(spark):
    rows = made_up_sales(3000, 3)
    odd = [("unseen", dt.date(2025, 3, 1), 2025, "zz", "zz999", "Maison", 80.0, None, 3000.0, None, None)]
    found = {r.id_mutation: r for r in price_model.estimate_unit_prices(spark.createDataFrame(rows + odd, SALE), 2025).collect()}
    target = [r for r in rows + odd if r[2] == 2025]
    assert set(found) == {r[0] for r in target} and all(r.estimated_prix_m2 > 0 for r in found.values())

    past = [r for r in rows if r[2] and r[2] < 2025]
    def plain(r):
        for same in (lambda o: r[4] and (o[4], o[5]) == (r[4], r[5]), lambda o: o[3] == r[3], lambda o: True):
            prices = sorted(o[8] for o in past if same(o))
            if prices:
                return prices[(len(prices) - 1) // 2]
    error = lambda estimate: math.sqrt(np.mean([math.log(estimate(r) / r[8]) ** 2 for r in target]))
    assert error(lambda r: found[r[0]].estimated_prix_m2) < error(plain)

    dearer = [(*r[:8], r[8] * 3, *r[9:]) if r[2] == 2025 else r for r in rows + odd]
    again = price_model.estimate_unit_prices(spark.createDataFrame(dearer, SALE), 2025).collect()
    assert all(r.estimated_prix_m2 == pytest.approx(found[r.id_mutation].estimated_prix_m2) for r in again)


def test_model_with_few_or_no_earlier_sales(spark):
    rows = [("a", dt.date(2024, 5, 1), 2024, "d", "c", "Maison", 50.0, 2, 2000.0, None, None),
            ("b", dt.date(2025, 5, 1), 2025, "d", "c", "Maison", 50.0, 2, 9000.0, None, None)]
    table = spark.createDataFrame(rows, SALE)
    assert [(r.id_mutation, round(r.estimated_prix_m2)) for r in price_model.estimate_unit_prices(table, 2025).collect()] == [("b", 2000)]
    assert price_model.estimate_unit_prices(table, 2024).collect() == []


def test_location_check_equals_plain_ray_casting(spark):
    dice = np.random.default_rng(4)

    def outline(x, y, radius, corners=9):
        ring = [[x + radius * r * math.cos(a), y + radius * r * math.sin(a)]
                for a, r in zip(np.linspace(0, 2 * math.pi, corners, endpoint=False), dice.uniform(0.6, 1.4, corners))]
        return ring + ring[:1]

    areas = [(f"c{i}", [[outline(2 + dice.normal() * 0.05, 48 + dice.normal() * 0.05, 0.04)] for _ in range(1 + i % 2)]) for i in range(6)]
    areas.append(("c0", [[outline(2, 48, 0.2), outline(2, 48, 0.03)]]))  # a second area of c0, with a hole
    feature = lambda code, kind, shape: {"type": "Feature", "properties": {"code": code}, "geometry": {"type": kind, "coordinates": shape}}
    features = [feature(c, "MultiPolygon", p) if len(p) > 1 else feature(c, "Polygon", p[0]) for c, p in areas]
    features += [feature("c1", "Point", [2, 48]), {"type": "Feature", "properties": {"code": "c1"}, "geometry": None}]
    files = [("1", json.dumps({"type": "FeatureCollection", "features": features[:4]})), ("2", json.dumps({"type": "FeatureCollection", "features": features[4:]})),
             ("3", '{"type": "FeatureCollection", "features": [{'), ("4", "")]
    rows = [(f"p{i}", None if i % 50 == 0 else f"c{i % 7}", 2 + float(dice.normal()) * 0.1, 48 + float(dice.normal()) * 0.1) for i in range(800)]
    table = spark.createDataFrame(rows + [("unplaced", "c1", None, 48.0)], "id_mutation string, code_commune string, longitude double, latitude double")
    found = {r.id_mutation: tuple(r)[1:] for r in locations.locate_sales(table, spark.createDataFrame(files, "departement string, geojson string")).collect()}

    def inside(x, y, polygon):
        crossings = sum((a[1] > y) != (b[1] > y) and x < a[0] + (b[0] - a[0]) * (y - a[1]) / (b[1] - a[1]) for ring in polygon for a, b in zip(ring, ring[1:]))
        return crossings % 2 == 1

    expected = {}
    for name, own, x, y in rows:
        held = sorted(code for code, polygons in areas if any(inside(x, y, p) for p in polygons))
        expected[name] = (own, "inside", own) if own in held else (own, "elsewhere", held[0]) if held else (own, "nowhere", None)
    assert found == expected
    assert {status for _, status, _ in expected.values()} == {"inside", "elsewhere", "nowhere"}
