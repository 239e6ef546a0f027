"""Class labels and their ordinal ladders."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from terroir.functions.numeric import col

# INSEE region code -> region name (18 regions, metropolitan then overseas).
REGION_NAMES = {
    "11": "Île-de-France", "24": "Centre-Val de Loire",
    "27": "Bourgogne-Franche-Comté", "28": "Normandie", "32": "Hauts-de-France",
    "44": "Grand Est", "52": "Pays de la Loire", "53": "Bretagne",
    "75": "Nouvelle-Aquitaine", "76": "Occitanie", "84": "Auvergne-Rhône-Alpes",
    "93": "Provence-Alpes-Côte d'Azur", "94": "Corse",
    "01": "Guadeloupe", "02": "Martinique", "03": "Guyane",
    "04": "La Réunion", "06": "Mayotte",
}

# Affordability classes, cheapest first, with their upper bound in years of income.
AFFORDABILITY_CLASSES = ["Très abordable", "Abordable", "Tendu", "Très tendu"]
# Commune size classes by population, smallest first.
SIZE_CLASSES = ["Village", "Bourg", "Petite ville", "Ville moyenne", "Grande ville"]
# Rail access ladder, weakest first.
RAIL_LEVELS = ["Non desservie", "Desservie", "Bien desservie", "Hub majeur"]
# Equipment ladder, weakest first.
EQUIPMENT_LEVELS = ["Sous-équipée", "Équipée", "Bien équipée", "Très équipée"]


def lookup(c: Column | str, mapping: dict) -> Column:
    """Constant map lookup; unknown keys and nulls give null."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), col(c))


def region_name(code_region: Column | str) -> Column:
    return lookup(code_region, REGION_NAMES)


def affordability_class(years: Column | str) -> Column:
    y = col(years)
    return (
        F.when(y.isNull(), F.lit(None).cast("string"))
        .when(y < 7, "Très abordable")
        .when(y < 12, "Abordable")
        .when(y < 18, "Tendu")
        .otherwise("Très tendu")
    )


def size_class(population: Column | str) -> Column:
    n = col(population)
    return (
        F.when(n.isNull(), F.lit(None).cast("string"))
        .when(n < 2000, "Village")
        .when(n < 5000, "Bourg")
        .when(n < 20000, "Petite ville")
        .when(n < 100000, "Ville moyenne")
        .otherwise("Grande ville")
    )


def rail_class(best_segment: Column | str) -> Column:
    s = col(best_segment)
    return F.when(s == "A", "Hub majeur").when(s == "B", "Bien desservie").otherwise("Desservie")


def equipment_level(present_count: Column | str) -> Column:
    n = col(present_count)
    return (
        F.when(n.isNull(), F.lit(None).cast("string"))
        .when(n <= 0, "Sous-équipée")
        .when(n <= 2, "Équipée")
        .when(n <= 4, "Bien équipée")
        .otherwise("Très équipée")
    )


def level_index(c: Column | str, ladder: list[str]) -> Column:
    """0-based position in a ladder; -1 for null or unknown labels."""
    return F.coalesce(F.array_position(F.array(*[F.lit(x) for x in ladder]), col(c)), F.lit(0)) - 1


def affordability_rank(c: Column | str) -> Column:
    """Sort value of an affordability class: 0-3, unknown or null 99."""
    c = col(c)
    out = F.lit(99)
    idx = F.array_position(F.array(*[F.lit(x) for x in AFFORDABILITY_CLASSES]), c)
    return F.when(idx > 0, idx - 1).otherwise(out).cast("int")
