"""Market indicators per commune (or district) and year, month or dwelling type."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terroir.functions.codes import is_district, parent_code, parent_name, rollup_code
from terroir.functions.labels import affordability_class, region_name, size_class
from terroir.functions.numeric import col

REFERENCE_SURFACE_M2 = 70


def lower_median(c: str) -> Column:
    """Exact lower median: the smallest value with at least half the group at or below it.

    ``percentile_disc`` keeps a value -> count map per group and merges maps
    map-side, so a hot commune is pre-aggregated before the shuffle and its
    state is bounded by the number of distinct values, not by the row count.
    """
    return F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {c})")


def approx_median(c: str, accuracy: int = 10000) -> Column:
    """Approximate median from a fixed-size quantile sketch (an actual value of the group)."""
    return F.percentile_approx(F.col(c), 0.5, accuracy)


def rollup_sales(sales: DataFrame) -> DataFrame:
    """District sales of Paris, Lyon and Marseille counted under their parent city."""
    return sales.withColumn("code_commune", rollup_code("code_commune"))


def mean_2dp(c: str) -> Column:
    """Mean of a 2-decimal column, summed exactly as decimals, rounded to 2 dp."""
    d = F.col(c).cast("decimal(20,2)")
    return F.round(F.try_divide(F.sum(d), F.count(d)), 2).cast("double")


def mean_coordinate(c: str) -> Column:
    """Mean coordinate to 6 dp, summed as decimals so that the result is order independent."""
    d = F.col(c).cast("decimal(24,10)")
    return F.round(F.try_divide(F.sum(d), F.count(d)), 6).cast("double")


def yearly_market(sales: DataFrame, key: str = "code_commune", approx: bool = False) -> DataFrame:
    """Per key and year: medians, mean price, count, mean position, first and last sale date."""
    med = approx_median if approx else lower_median
    return sales.groupBy(F.col("code_commune").alias(key), "year").agg(
        F.min("nom_commune").alias("sales_nom"),
        F.min("code_departement").alias("code_departement"),
        med("prix_m2").alias("prix_m2_median"),
        mean_2dp("prix_m2").alias("prix_m2_mean"),
        F.round(med("surface_reelle_bati"), 2).alias("surface_median"),
        F.count(F.lit(1)).alias("nb_transactions"),
        mean_coordinate("longitude").alias("longitude"),
        mean_coordinate("latitude").alias("latitude"),
        F.min("date_mutation").alias("period_start"),
        F.max("date_mutation").alias("period_end"),
    )


def latest_per_key(df: DataFrame, key: str, year: str = "year") -> DataFrame:
    """Whole row with the greatest year per key (ties broken on the other columns).

    Implemented as an aggregate of ``max(struct(year, ...))`` so that partial
    aggregation runs before the shuffle; rows with a null year are ignored.
    """
    others = [c for c in df.columns if c not in (key, year)]
    best = (
        df.filter(F.col(year).isNotNull())
        .groupBy(key)
        .agg(F.max(F.struct(F.col(year), *[F.col(c) for c in others])).alias("_r"))
    )
    return best.select(key, *[F.col(f"_r.{c}").alias(c) for c in [year] + others])


def affordability_columns(df: DataFrame, price: str = "prix_m2_median", income: str = "revenu_median",
                          population: str = "population", surface: int = REFERENCE_SURFACE_M2) -> DataFrame:
    """Years of income for ``surface`` m2, m2 bought by a year of income, and the two class labels."""
    p, r = F.col(price), F.col(income)
    years = F.when(r > 0, F.round(p * surface / r, 1))
    return (
        df.withColumn("affordability_years", years)
        .withColumn("m2_par_an", F.when(p > 0, F.round(r / p, 1)))
        .withColumn("affordability_class", affordability_class("affordability_years"))
        .withColumn("type_commune", size_class(col(population)))
    )


CITY_METRICS_COLUMNS = [
    "code_commune", "year", "nom_commune", "code_departement", "region", "population", "insee_ref_year",
    "type_commune", "revenu_median", "revenu_ref_year", "affordability_years", "m2_par_an",
    "affordability_class", "prix_m2_median", "prix_m2_mean", "surface_median", "nb_transactions",
    "longitude", "latitude", "period_start", "period_end",
]


def _with_context(market: DataFrame, census: DataFrame, income: DataFrame, key: str) -> DataFrame:
    """Attach the latest census and income of each key to every sale year (not an as-of join).

    Census and income are bounded by the number of communes; the planner
    broadcasts them when their measured size allows and falls back to a
    sort-merge join otherwise.
    """
    latest_census = latest_per_key(
        census.select(F.col("code_insee").alias(key), "year", "nom_commune", "code_region", "population"), key
    ).select(key, F.col("year").alias("insee_ref_year"), F.col("nom_commune").alias("census_nom"),
             "code_region", "population")
    latest_income = latest_per_key(
        income.select(F.col("code_insee").alias(key), "year", "revenu_median"), key
    ).select(key, F.col("year").alias("revenu_ref_year"), "revenu_median")
    return market.join(latest_census, key, "left").join(latest_income, key, "left")


def city_metrics(sales: DataFrame, census: DataFrame, income: DataFrame, approx: bool = False) -> DataFrame:
    """Gold ``city_metrics``: one row per commune and sale year, districts rolled up.

    The census name wins over the sales name; every sale year carries the
    latest census and income vintage of the commune.
    """
    market = yearly_market(rollup_sales(sales), "code_commune", approx)
    df = _with_context(market, census, income, "code_commune")
    df = affordability_columns(df)
    return df.select(
        "code_commune",
        F.col("year").cast("smallint").alias("year"),
        F.coalesce("census_nom", "sales_nom").alias("nom_commune"),
        "code_departement",
        region_name("code_region").alias("region"),
        F.col("population").cast("int").alias("population"),
        F.col("insee_ref_year").cast("smallint").alias("insee_ref_year"),
        "type_commune",
        "revenu_median",
        F.col("revenu_ref_year").cast("smallint").alias("revenu_ref_year"),
        "affordability_years",
        "m2_par_an",
        "affordability_class",
        "prix_m2_median",
        "prix_m2_mean",
        "surface_median",
        "nb_transactions",
        "longitude",
        "latitude",
        "period_start",
        "period_end",
    )


def district_metrics(sales: DataFrame, census: DataFrame, income: DataFrame) -> DataFrame:
    """Gold ``arrondissement_metrics``: city metrics of each Paris, Lyon or Marseille district on its own data."""
    district_sales = sales.filter(is_district("code_commune"))
    market = yearly_market(district_sales, "code_arrondissement")
    df = _with_context(market, census, income, "code_arrondissement")
    df = affordability_columns(df)
    return df.select(
        "code_arrondissement",
        F.col("year").cast("smallint").alias("year"),
        F.coalesce("census_nom", "sales_nom").alias("nom_arrondissement"),
        parent_code("code_arrondissement").alias("code_commune_parent"),
        parent_name("code_arrondissement").alias("nom_commune_parent"),
        "code_departement",
        region_name("code_region").alias("region"),
        F.col("population").cast("int").alias("population"),
        F.col("insee_ref_year").cast("smallint").alias("insee_ref_year"),
        "type_commune",
        "revenu_median",
        F.col("revenu_ref_year").cast("smallint").alias("revenu_ref_year"),
        "affordability_years",
        "m2_par_an",
        "affordability_class",
        "prix_m2_median",
        "prix_m2_mean",
        "surface_median",
        "nb_transactions",
        "longitude",
        "latitude",
        "period_start",
        "period_end",
    )


def monthly_trend(sales: DataFrame) -> DataFrame:
    """Gold ``city_price_trend``: median unit price and count per commune, year and month."""
    return rollup_sales(sales).groupBy("code_commune", "year", "month").agg(
        F.round(lower_median("prix_m2"), 2).alias("prix_m2_median"),
        F.count(F.lit(1)).alias("nb_transactions"),
    ).select(
        "code_commune",
        F.col("year").cast("smallint").alias("year"),
        F.col("month").cast("smallint").alias("month"),
        "prix_m2_median",
        "nb_transactions",
    )


def price_by_type(sales: DataFrame) -> DataFrame:
    """Gold ``housing_price_by_type``: medians and count per commune and dwelling type, all years pooled."""
    return rollup_sales(sales).groupBy("code_commune", "type_local").agg(
        F.round(lower_median("prix_m2"), 2).alias("prix_m2_median"),
        F.round(lower_median("surface_reelle_bati"), 2).alias("surface_median"),
        F.count(F.lit(1)).alias("nb_transactions"),
    )


def approx_price_medians(sales: DataFrame, relative_error: float = 0.0001) -> DataFrame:
    """Sketch-based medians per commune and year for very large groups.

    ``percentile_approx`` with accuracy ``1/relative_error`` keeps a bounded
    sketch per group whatever its size and returns an actual value whose rank
    is within ``relative_error * n`` of the exact lower median.
    """
    accuracy = int(round(1.0 / relative_error))
    return rollup_sales(sales).groupBy("code_commune", "year").agg(
        approx_median("prix_m2", accuracy).alias("prix_m2_median"),
        approx_median("surface_reelle_bati", accuracy).alias("surface_median"),
        F.count(F.lit(1)).alias("nb_transactions"),
    ).select(
        "code_commune", F.col("year").cast("smallint").alias("year"), "prix_m2_median",
        "surface_median", "nb_transactions",
    )
