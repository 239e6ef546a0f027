"""French number formatting for written texts (decimal comma, narrow no-break space for thousands)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from terroir.functions.numeric import col, js_round

THOUSANDS_SEPARATOR = "\u202f"


def fr_number(c: Column | str) -> Column:
    """Format a number with at most one decimal, French style; the value must already be rounded."""
    text = F.call_function("format_number", col(c).cast("double"), F.lit("#,##0.###"))
    return F.translate(text, ",.", THOUSANDS_SEPARATOR + ",")


def fr_int(c: Column | str) -> Column:
    """``Math.round`` then French formatting."""
    return fr_number(js_round(col(c)))


def fr_dec(c: Column | str) -> Column:
    """Round to one decimal (``Math.round(v * 10) / 10``) then French formatting."""
    return fr_number(js_round(col(c) * 10) / 10)


def fr_eur_m2(c: Column | str) -> Column:
    return F.concat(fr_int(c), F.lit(" €/m²"))
