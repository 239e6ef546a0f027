"""Age structure and share of women per commune and census year."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terroir.functions.codes import is_district

UNDER_25 = ["Y_LT15", "Y15T24"]
FROM_25_TO_64 = ["Y25T39", "Y40T54", "Y55T64"]
OVER_65 = ["Y65T79", "Y_GE80"]


def _total_cells(bands: list[str]) -> Column:
    return F.sum(F.when((F.col("sex") == "_T") & F.col("age_band").isin(bands), F.col("population")))


def _pct(part: Column) -> Column:
    return F.round(F.try_divide(F.lit(100.0) * F.coalesce(part, F.lit(0)), F.col("total")), 2)


def demographic_profile(age_sex: DataFrame) -> DataFrame:
    """Gold ``commune_profile``: shares under 25, 25-64, 65+ and of women; districts excluded.

    Totals are sums of integer cells, so the result does not depend on row order.
    """
    cells = age_sex.filter(~is_district("code_insee"))
    all_bands = UNDER_25 + FROM_25_TO_64 + OVER_65
    agg = cells.groupBy("code_insee", "year").agg(
        _total_cells(all_bands).alias("total"),
        _total_cells(UNDER_25).alias("u25"),
        _total_cells(FROM_25_TO_64).alias("mid"),
        _total_cells(OVER_65).alias("o65"),
        F.sum(F.when(F.col("sex") == "F", F.col("population"))).alias("women"),
    ).filter(F.col("total") > 0)
    return agg.select(
        F.col("code_insee").alias("code_commune"),
        F.col("year").cast("smallint").alias("year"),
        F.col("total").cast("int").alias("population_total"),
        _pct(F.col("u25")).alias("pct_moins25"),
        _pct(F.col("mid")).alias("pct_25_64"),
        _pct(F.col("o65")).alias("pct_65plus"),
        _pct(F.col("women")).alias("part_femmes"),
    )
