"""A price index that compares like with like, where plain medians drift with what happens to sell."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

NATIONAL = "FR"
BASE = 100.0


def mix_adjusted_index(sales: DataFrame) -> DataFrame:
    """Quarterly index per department and for the whole country (``FR``).

    A stratum is a dwelling type in a commune.  Each quarter is compared with the series' previous quarter over the strata
    sold in both: their changes of mean log price, weighted by their sales in both quarters.  A quarter that shares no
    stratum with the one before starts anew at 100, and ``base_start`` names that start.  Sales without a date or a commune
    take no part.  Sales are summed by stratum within each task first, so only strata move between tasks.
    """
    strata = sales.filter("date_mutation is not null and code_commune is not null").groupBy(
        "code_departement", "code_commune", "type_local", F.trunc("date_mutation", "quarter").alias("quarter_start"),
    ).agg(F.count("*").alias("n"), F.sum(F.ln("prix_m2")).alias("log_sum"))
    in_series = strata.withColumn("code_departement", F.explode(F.array("code_departement", F.lit(NATIONAL)))).groupBy(
        "code_departement", "code_commune", "type_local", "quarter_start").agg(F.sum("n").alias("n"), F.sum("log_sum").alias("log_sum"))

    by_series = Window.partitionBy("code_departement").orderBy("quarter_start")
    quarters = in_series.groupBy("code_departement", "quarter_start").agg(F.sum("n").alias("n_sales")).withColumn(
        "quarter_before", F.lag("quarter_start").over(by_series))

    by_stratum = Window.partitionBy("code_departement", "code_commune", "type_local").orderBy("quarter_start")
    mean = F.col("log_sum") / F.col("n")
    changes = in_series.select(
        "code_departement", "quarter_start", F.lag("quarter_start").over(by_stratum).alias("sold_before"),
        (F.col("n") + F.lag("n").over(by_stratum)).alias("weight"), (mean - F.lag(mean).over(by_stratum)).alias("change"))

    matched = F.col("sold_before") == F.col("quarter_before")
    linked = changes.join(quarters, ["code_departement", "quarter_start"]).groupBy("code_departement", "quarter_start", "n_sales").agg(
        F.count_if(matched).alias("n_matched"),
        F.try_divide(F.sum(F.when(matched, F.col("weight") * F.col("change"))), F.sum(F.when(matched, F.col("weight")))).alias("step"))
    based = linked.withColumn("base_start", F.max(F.when(F.col("n_matched") == 0, F.col("quarter_start"))).over(by_series))
    since_base = Window.partitionBy("code_departement", "base_start").orderBy("quarter_start")
    return based.select(
        "code_departement", "quarter_start", "n_sales", "n_matched", "base_start",
        (BASE * F.exp(F.sum(F.coalesce("step", F.lit(0.0))).over(since_base))).alias("index_value"))
