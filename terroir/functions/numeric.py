"""Rounding, clamping and decimal-exact helpers.

Three rounding rules coexist in the product and each is kept where it applies:

* ``round_half_up`` - half away from zero on the decimal text of a double
  (Spark's ``round``), used by every ETL and Gold column;
* ``js_round`` - ``floor(x + 0.5)``, the rounding of the buyer-facing scores;
* ``round_half_even`` - banker's rounding, used by quality percentages.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_up(c: Column | str, scale: int = 0) -> Column:
    return F.round(col(c), scale)


def round_half_even(c: Column | str, scale: int = 0) -> Column:
    return F.bround(col(c), scale)


def js_round(c: Column | str) -> Column:
    """``Math.round``: floor(x + 0.5), returned as bigint."""
    return F.floor(col(c) + F.lit(0.5))


def clamp01(c: Column | str) -> Column:
    """Limit to [0, 1] while keeping nulls null (``greatest``/``least`` skip nulls)."""
    c = col(c)
    return F.when(c.isNull(), F.lit(None).cast("double")).otherwise(
        F.greatest(F.lit(0.0), F.least(F.lit(1.0), c))
    )


def as_decimal(c: Column | str, precision: int = 20, scale: int = 2) -> Column:
    """Fixed-scale decimal view of a rounded double, so that sums do not depend on row order."""
    return col(c).cast(f"decimal({precision},{scale})")


def weighted_mean(x: Column | str, w: Column | str, scale: int = 2, skip_null_weights: bool = False) -> Column:
    """sum(x*w over rows having both) / sum(w over rows having w); null when that sum is 0.

    Weights of rows whose value is null stay in the denominator, as the
    national headline has always computed it (which biases it low); with
    ``skip_null_weights`` only rows having a value count.  Sums run on decimals.
    """
    x, w = col(x), col(w)
    num = F.sum(as_decimal(x, 28, scale) * w.cast("decimal(20,0)"))
    den = F.sum((F.when(x.isNotNull(), w) if skip_null_weights else w).cast("decimal(20,0)"))
    return F.when(den == 0, F.lit(None)).otherwise(num / den)


def cents(c: Column | str) -> Column:
    """A 2-decimal amount as an exact integer number of cents."""
    return F.round(col(c) * 100).cast("decimal(38,0)")


def rounded_ratio(num: Column, den: Column) -> Column:
    """``floor(num / den + 0.5)`` computed exactly on integers (``Math.round`` of a rational).

    Works on integral or integer-valued decimal columns of any sign; null
    when ``den`` is 0 or null.  Doubles would land on either side of an
    exact ``.5``; integer arithmetic does not.
    """
    num = num.cast("decimal(38,0)")
    den = den.cast("decimal(38,0)")
    sign = F.when(den < 0, F.lit(-1)).otherwise(F.lit(1)).cast("decimal(38,0)")
    a = (num * 2 + den) * sign
    b = den * 2 * sign
    exact = (a - F.pmod(a, b)) / b
    return F.when(den == 0, F.lit(None)).otherwise(exact.cast("long"))
