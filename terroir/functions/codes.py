"""Commune code rules: padding, district rollup and parent city lookup."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from terroir.functions.numeric import col

# District code prefix -> (parent city code, parent city name): Paris, Lyon, Marseille.
DISTRICT_PARENTS = [
    ("751", "75056", "Paris"),
    ("6938", "69123", "Lyon"),
    ("132", "13055", "Marseille"),
]

# Commune code format accepted by the quality rules (Corsica keeps 2A / 2B).
CODE_PATTERN = r"^(2[AB][0-9]{3}|[0-9]{5})$"


def pad_code(c: Column | str, width: int = 5) -> Column:
    """Left-pad with '0' to ``width`` characters; longer text is cut (``lpad``)."""
    return F.lpad(col(c), width, "0")


def is_district(c: Column | str) -> Column:
    c = col(c)
    cond = F.lit(False)
    for prefix, _, _ in DISTRICT_PARENTS:
        cond = cond | c.startswith(prefix)
    return F.coalesce(cond, F.lit(False))


def rollup_code(c: Column | str) -> Column:
    """Rewrite a district code to its parent city code; other codes are unchanged."""
    c = col(c)
    out = None
    for prefix, parent, _ in DISTRICT_PARENTS:
        out = (F.when if out is None else out.when)(c.startswith(prefix), F.lit(parent))
    return out.otherwise(c)


def parent_code(c: Column | str) -> Column:
    c = col(c)
    out = None
    for prefix, parent, _ in DISTRICT_PARENTS:
        out = (F.when if out is None else out.when)(c.startswith(prefix), F.lit(parent))
    return out


def parent_name(c: Column | str) -> Column:
    c = col(c)
    out = None
    for prefix, _, name in DISTRICT_PARENTS:
        out = (F.when if out is None else out.when)(c.startswith(prefix), F.lit(name))
    return out


def code_from_geo(geo: Column | str) -> Column:
    """``2022-COM-01053`` -> ``01053``: strip through the last COM-/ARM- marker, pad to 5."""
    return pad_code(F.regexp_replace(col(geo), r"^.*(COM-|ARM-)", ""))


def is_commune_geo(geo: Column | str) -> Column:
    g = col(geo)
    return g.contains("COM-") | g.contains("ARM-")
