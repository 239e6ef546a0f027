"""Operators on small hand-built rows: thresholds, nulls, ties and the product's worked examples.

All rows below are made up for the tests.
"""

import math
import random

import pytest
from pyspark.sql import functions as F

from terroir.functions.geo import distance_km
from terroir.functions.numeric import rounded_ratio
from terroir.functions.text import fr_dec, fr_int
from terroir.operators import market, quality, serving
from terroir.operators.ingest import bronze_key
from terroir.operators.ordering import with_position
from terroir.operators.sales import clean_sales
from terroir.sources.schemas import SALES_RAW_COLUMNS

RAW_DEFAULTS = {c: None for c in SALES_RAW_COLUMNS}


def raw_rows(spark, rows):
    full = []
    for r in rows:
        d = dict(RAW_DEFAULTS, nature_mutation="Vente", date_mutation="2024-03-01", code_departement="75",
                 code_commune="75101", nom_commune="X", year="2024", departement="75", longitude="2.3",
                 latitude="48.8", nombre_pieces_principales="3")
        d.update(r)
        full.append(tuple(d[c] for c in SALES_RAW_COLUMNS))
    return spark.createDataFrame(full, ", ".join(f"{c} string" for c in SALES_RAW_COLUMNS))


def test_clean_sales_edge_cases(spark):
    rows = [
        # a house with an outbuilding: kept
        dict(id_mutation="A", type_local="Maison", valeur_fonciere="300000", surface_reelle_bati="100"),
        dict(id_mutation="A", type_local="Dépendance", valeur_fonciere="300000", surface_reelle_bati="10"),
        # two dwellings in one sale: dropped
        dict(id_mutation="B", type_local="Appartement", valeur_fonciere="300000", surface_reelle_bati="50"),
        dict(id_mutation="B", type_local="Appartement", valeur_fonciere="300000", surface_reelle_bati="40"),
        # an exact repeated row: dropped
        dict(id_mutation="C", type_local="Maison", valeur_fonciere="200000", surface_reelle_bati="80"),
        dict(id_mutation="C", type_local="Maison", valeur_fonciere="200000", surface_reelle_bati="80"),
        # surface exactly 9: dropped; unparsable numbers: dropped
        dict(id_mutation="D", type_local="Maison", valeur_fonciere="90000", surface_reelle_bati="9"),
        dict(id_mutation="E", type_local="Maison", valeur_fonciere="N/A", surface_reelle_bati="50"),
        dict(id_mutation="F", type_local="Maison", valeur_fonciere="100000", surface_reelle_bati="45,5"),
        # price exactly 500 and 20000 per m2: kept
        dict(id_mutation="G", type_local="Maison", valeur_fonciere="5000", surface_reelle_bati="10"),
        dict(id_mutation="H", type_local="Appartement", valeur_fonciere="200000", surface_reelle_bati="10"),
        # just outside the band: dropped
        dict(id_mutation="I", type_local="Maison", valeur_fonciere="4999", surface_reelle_bati="10"),
        # other natures and wrong case: dropped
        dict(id_mutation="J", type_local="Maison", nature_mutation="vente", valeur_fonciere="1e5", surface_reelle_bati="50"),
        dict(id_mutation="K", type_local="Maison", nature_mutation="Vente ", valeur_fonciere="1e5", surface_reelle_bati="50"),
        dict(id_mutation="L", type_local="Maison", nature_mutation="Echange", valeur_fonciere="1e5", surface_reelle_bati="50"),
        # odd codes, odd date, rooms as 3.0
        dict(id_mutation="M", type_local="Maison", valeur_fonciere="100000", surface_reelle_bati="50",
             code_commune="1053", date_mutation="05/06/2024", nombre_pieces_principales="3.0"),
        dict(id_mutation="N", type_local="Maison", valeur_fonciere="100000", surface_reelle_bati="50", code_commune="2A004"),
        dict(id_mutation="O", type_local="Maison", valeur_fonciere="100000", surface_reelle_bati="50", code_commune="97101"),
    ]
    out = {r.id_mutation: r for r in clean_sales(raw_rows(spark, rows)).collect()}
    assert sorted(out) == ["A", "G", "H", "M", "N", "O"]
    assert out["A"].prix_m2 == 3000.0 and out["A"].type_local == "Maison"
    assert out["G"].prix_m2 == 500.0 and out["H"].prix_m2 == 20000.0
    assert out["M"].code_commune == "01053" and out["M"].date_mutation is None and out["M"].year is None
    assert out["M"].nombre_pieces_principales == 3
    assert out["N"].code_commune == "2A004" and out["O"].code_commune == "97101"
    assert out["A"].year == 2024 and out["A"].month == 3


def test_unit_price_rounds_half_away_from_zero(spark):
    rows = [dict(id_mutation="R", type_local="Maison", valeur_fonciere="40002", surface_reelle_bati="16")]
    assert clean_sales(raw_rows(spark, rows)).first().prix_m2 == 2500.13


def test_affordability_worked_values(spark):
    df = spark.createDataFrame(
        [(9562.0, 33650.0, None), (3255.53, 24500.0, 511684), (700.0, 7000.0, 1999), (1000.0, 5833.33, 2000),
         (1000.0, 0.0, 5000), (None, 20000.0, None)],
        "prix_m2_median double, revenu_median double, population int")
    rows = market.affordability_columns(df).collect()
    assert (rows[0].affordability_years, rows[0].m2_par_an, rows[0].affordability_class) == (19.9, 3.5, "Très tendu")
    assert (rows[1].affordability_years, rows[1].affordability_class, rows[1].type_commune) == (9.3, "Abordable", "Grande ville")
    assert (rows[2].affordability_years, rows[2].affordability_class, rows[2].type_commune) == (7.0, "Abordable", "Village")
    assert (rows[3].affordability_years, rows[3].affordability_class, rows[3].type_commune) == (12.0, "Tendu", "Bourg")
    assert rows[4].affordability_years is None and rows[4].affordability_class is None
    assert rows[5].m2_par_an is None and rows[5].type_commune is None


ENRICHED_SCHEMA = ("code_commune string, code_departement string, prix_m2_median double, affordability_class string, "
                   "desserte_class string, distance_gare_km double, niveau_equipement string, pct_moins25 double, "
                   "pct_25_64 double, pct_65plus double")


def test_haversine_worked_value(spark):
    d = spark.range(1).select(distance_km(F.lit(48.880185), F.lit(2.355151), F.lit(48.876742), F.lit(2.358424)).alias("d"))
    assert round(d.first().d, 2) == 0.45


def _brute_nearest(points, stations, max_km=150.0):
    out = {}
    for code, lat, lon in points:
        best = None
        for uic, slat, slon in stations:
            p1, p2 = math.radians(lat), math.radians(slat)
            a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin((math.radians(slon) - math.radians(lon)) / 2) ** 2
            d = 2 * 6371.0 * math.asin(math.sqrt(a))
            if d <= max_km and (best is None or (d, uic) < best):
                best = (d, uic)
        out[code] = best[1] if best else None
    return out


def test_national_headline_worked_value(spark):
    cols = serving.ENRICHED_COLUMNS
    base = {c: None for c in cols}
    rows = []
    for code, price, n in (("75056", 10000.0, 100), ("69123", 5000.0, 60)):
        d = dict(base, code_commune=code, prix_m2_median=price, nb_transactions=n, year=2024)
        rows.append(tuple(d[c] for c in cols))
    schema = ("code_commune string, year smallint, nom_commune string, code_departement string, region string, "
              "population int, insee_ref_year smallint, type_commune string, revenu_median double, "
              "revenu_ref_year smallint, affordability_years double, m2_par_an double, affordability_class string, "
              "prix_m2_median double, prix_m2_mean double, surface_median double, nb_transactions bigint, "
              "longitude double, latitude double, nb_gares bigint, distance_gare_km double, gare_proche_nom string, "
              "desserte_class string, niveau_equipement string, nb_total_equipements int, nb_sante int, "
              "nb_commerces int, nb_enseignement int, nb_supermarche int, pct_moins25 double, pct_25_64 double, "
              "pct_65plus double")
    head = serving.national_headline(spark.createDataFrame(rows, schema)).first()
    assert head.prix_m2_median == 8125.0 and head.nb_transactions == 160 and head.code_commune == "FR"


def test_page_totals(spark):
    two = spark.createDataFrame([("a", "x"), ("b", "y")], "code_commune string, nom_commune string")
    assert serving.page_totals(two, size=1).first().pages == 2
    many = spark.range(32448).select(F.col("id").cast("string").alias("code_commune"), F.lit("n").alias("nom_commune"))
    r = serving.page_totals(many, page=3, size=50).first()
    assert (r.total, r.pages, r.offset) == (32448, 649, 100)
    assert serving.page_totals(two, size=0).first().pages == 0


def test_quality_rules_edge_cases(spark):
    df = spark.createDataFrame([("01053", 1.0), ("2A004", None), ("123", 5.0), ("01053", 1.0)], "code string, v double")
    rules = [
        quality.Rule("n", "volume", min_rows=5),
        quality.Rule("c", "completeness", ("code", "v")),
        quality.Rule("r", "range", ("v",), min=0, max=2),
        quality.Rule("ri", "range", ("v",), min=0, max=2, ignore_nulls=True),
        quality.Rule("x", "regex", ("code",), pattern=r"^(2[AB][0-9]{3}|[0-9]{5})$"),
        quality.Rule("u", "uniqueness", ("code", "v")),
        quality.Rule("f", "freshness"),
    ]
    got = {r.name: r for r in quality.evaluate(df, rules).collect()}
    assert (got["n"].passed, got["n"].observed, got["n"].status) == (False, 4.0, "FAIL")
    assert got["c"].observed == 25.0
    assert got["r"].observed == 50.0 and got["ri"].observed == 25.0
    assert got["x"].observed == 25.0
    assert (got["u"].observed, got["u"].severity, got["u"].status) == (25.0, "warning", "WARN")
    assert (got["f"].passed, got["f"].observed, got["f"].severity) == (False, 0.0, "warning")
    empty = quality.evaluate(df.limit(0), rules[1:3])
    assert [r.observed for r in empty.collect()] == [0.0, 0.0]


def test_positions_are_a_total_order(spark):
    rng = random.Random(3)
    data = [(f"k{i}", rng.choice([None, 1.0, 2.0, 3.0])) for i in range(500)]
    df = spark.createDataFrame(data, "k string, v double").repartition(7)
    got = sorted((r.position, r.k) for r in with_position(df, [F.col("v").desc_nulls_last(), F.col("k").asc()]).collect())
    want = sorted(data, key=lambda t: (t[1] is None, -(t[1] or 0), t[0]))
    assert [k for _, k in got] == [k for k, _ in want]
    assert [p for p, _ in got] == list(range(1, 501))


def test_rounded_ratio_is_math_round(spark):
    df = spark.createDataFrame([(5, 2), (-5, 2), (7, 2), (-7, 2), (1, 3), (2, 3), (0, 5), (3, 0)], "n long, d long")
    got = [r.x for r in df.select(rounded_ratio(F.col("n"), F.col("d")).alias("x")).collect()]
    assert got == [3, -2, 4, -3, 0, 1, 0, None]


def test_french_number_format(spark):
    r = spark.range(1).select(fr_int(F.lit(1234567.4)).alias("i"), fr_dec(F.lit(12.25)).alias("d"),
                              fr_dec(F.lit(3.0)).alias("e")).first()
    assert (r.i, r.d, r.e) == ("1 234 567", "12,3", "3")


def test_bronze_key():
    assert bronze_key("dvf", "2A.csv.gz", year=2023, departement="2A") == "dvf/year=2023/departement=2A/2A.csv.gz"


def test_rounded_ratio_matches_exact_fractions(spark):
    from fractions import Fraction

    rng = random.Random(11)
    pairs = [(rng.randint(-10**12, 10**12), rng.choice([1, 2, 3, 7, 10, 100, 200]) * rng.choice([1, -1]))
             for _ in range(300)]
    pairs += [(5, 10), (-5, 10), (15, 10), (-15, 10), (1, 2), (-1, 2)]
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r.x for r in df.select(rounded_ratio(F.col("n"), F.col("d")).alias("x")).collect()]
    want = [math.floor(Fraction(n, d) + Fraction(1, 2)) for n, d in pairs]
    assert got == want


def test_amenity_options(spark):
    from terroir.operators.amenities import amenity_pivot

    rows = [("75056", "D", "D265", 2, 2024), ("75101", "D", "D265", 1, 2024), ("75101", "D", "D265", 5, 2023),
            ("01001", "B", "B207", 1, 2023)]
    df = spark.createDataFrame(rows, "code_insee string, facility_dom string, facility_type string, nb int, year long")
    default = {r.code_commune: r.nb_medecin for r in amenity_pivot(df).collect()}
    assert default == {"75056": 8, "01001": 0}
    no_parent = {r.code_commune: r.nb_medecin for r in amenity_pivot(df, drop_parent_rows=True).collect()}
    assert no_parent == {"75056": 6, "01001": 0}
    latest = {r.code_commune: r.nb_medecin for r in amenity_pivot(df, latest_vintage_only=True).collect()}
    assert latest == {"75056": 3, "01001": 0}


def test_national_mean_with_and_without_null_weights(spark):
    cols = serving.ENRICHED_COLUMNS
    base = {c: None for c in cols}
    rows = [tuple(dict(base, code_commune="75056", prix_m2_median=10000.0, nb_transactions=100)[c] for c in cols),
            tuple(dict(base, code_commune="69123", prix_m2_median=None, nb_transactions=60)[c] for c in cols)]
    schema = ", ".join(f"{c} {t}" for c, t in zip(cols, [
        "string", "smallint", "string", "string", "string", "int", "smallint", "string", "double", "smallint",
        "double", "double", "string", "double", "double", "double", "bigint", "double", "double", "bigint",
        "double", "string", "string", "string", "int", "int", "int", "int", "int", "double", "double", "double"]))
    df = spark.createDataFrame(rows, schema)
    assert serving.national_headline(df).first().prix_m2_median == 6250.0
    assert serving.national_headline(df, skip_null_weights=True).first().prix_m2_median == 10000.0
