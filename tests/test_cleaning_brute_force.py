"""Sale cleaning against a plain-Python implementation of the same rules, on generated odd rows.

Every row here is made up for the test.
"""

import datetime as dt
import random
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

from terroir.operators.sales import clean_sales
from terroir.sources.schemas import SALES_RAW_COLUMNS

NATURES = ["Vente", "Vente", "Vente", "vente", "Vente ", "Echange", None]
TYPES = ["Maison", "Appartement", "Appartement", "Dépendance", "maison", None]
NUMBERS = ["100000", "250000.5", "0", "N/A", None, "45,5", "9", "10", "9.01", "120", "35.5", "5000", "200000", "1.00"]
DATES = ["2024-03-05", "2023-12-31", "05/03/2024", None, "2024-13-01", "2022-02-29"]
CODES = ["75101", "1053", "2A004", "97101", "123456", None, "69381"]


def _num(s):
    if s is None:
        return None
    try:
        return float(s)
    except ValueError:
        return None


def _date(s):
    try:
        return dt.datetime.strptime(s, "%Y-%m-%d").date() if s and len(s) == 10 else None
    except ValueError:
        return None


def _expected(rows):
    res = [r for r in rows if r["nature_mutation"] == "Vente" and r["type_local"] in ("Maison", "Appartement")]
    per_sale = Counter(r["id_mutation"] for r in res)
    out = {}
    for r in res:
        if per_sale[r["id_mutation"]] != 1:
            continue
        value, surface = _num(r["valeur_fonciere"]), _num(r["surface_reelle_bati"])
        if surface is None or value is None or not (surface > 9 and value > 0):
            continue
        prix = float(Decimal(repr(value / surface)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))
        if not 500 <= prix <= 20000:
            continue
        code = r["code_commune"]
        date = _date(r["date_mutation"])
        out[r["id_mutation"]] = (None if code is None else code.rjust(5, "0")[:5], date, prix)
    return out


def test_cleaning_matches_brute_force(spark):
    rng = random.Random(5)
    rows = []
    for i in range(4000):
        sale = f"2024-{rng.randint(1, 5000)}"
        row = {c: None for c in SALES_RAW_COLUMNS}
        row.update(id_mutation=sale, nature_mutation=rng.choice(NATURES), type_local=rng.choice(TYPES),
                   valeur_fonciere=rng.choice(NUMBERS), surface_reelle_bati=rng.choice(NUMBERS),
                   date_mutation=rng.choice(DATES), code_commune=rng.choice(CODES), code_departement="75",
                   year="2024", departement="75", nom_commune="N")
        rows.append(row)
        if rng.random() < 0.05:
            rows.append(dict(row))  # an exact repeated row
    df = spark.createDataFrame([tuple(r[c] for c in SALES_RAW_COLUMNS) for r in rows],
                               ", ".join(f"{c} string" for c in SALES_RAW_COLUMNS))
    got = {r.id_mutation: (r.code_commune, r.date_mutation, r.prix_m2) for r in clean_sales(df).collect()}
    want = _expected(rows)
    assert len(want) > 20
    assert got == want
