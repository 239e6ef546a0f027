"""Serving queries over the Gold tables: enriched communes, national rollups, listings, details."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terroir.functions.numeric import cents, rounded_ratio, weighted_mean
from terroir.operators.market import latest_per_key
from terroir.operators.ordering import nulls_last, top_k, with_position

ENRICHED_COLUMNS = [
    "code_commune", "year", "nom_commune", "code_departement", "region", "population", "insee_ref_year",
    "type_commune", "revenu_median", "revenu_ref_year", "affordability_years", "m2_par_an",
    "affordability_class", "prix_m2_median", "prix_m2_mean", "surface_median", "nb_transactions",
    "longitude", "latitude", "nb_gares", "distance_gare_km", "gare_proche_nom", "desserte_class",
    "niveau_equipement", "nb_total_equipements", "nb_sante", "nb_commerces", "nb_enseignement",
    "nb_supermarche", "pct_moins25", "pct_25_64", "pct_65plus",
]


def filter_cities(city_metrics: DataFrame, departement: str | None = None, query: str | None = None) -> DataFrame:
    """Optional department equality and case-insensitive name pattern (``%`` and ``_`` are wildcards)."""
    df = city_metrics
    if departement is not None:
        df = df.filter(F.col("code_departement") == F.lit(departement))
    if query is not None:
        df = df.filter(F.lower("nom_commune").like(f"%{query.lower()}%"))
    return df


def enriched_cities(city_metrics: DataFrame, transport: DataFrame, equipment: DataFrame,
                    demographics: DataFrame, departement: str | None = None,
                    query: str | None = None) -> DataFrame:
    """One row per commune: its latest market year with rail access, amenities and latest age profile.

    Filters apply before the latest year is picked.  All four inputs hold at
    most one row per commune after the latest-year step, so the joins are
    bounded by the commune count.
    """
    base = filter_cities(city_metrics, departement, query).filter(
        F.col("code_commune").isNotNull() & F.col("year").isNotNull()
    ).drop("period_start", "period_end")
    latest = latest_per_key(base, "code_commune")
    rail = transport.select("code_commune", "nb_gares", "distance_gare_km", "gare_proche_nom", "desserte_class")
    amen = equipment.select(
        "code_commune", "niveau_equipement", F.col("nb_total").alias("nb_total_equipements"), "nb_sante",
        "nb_commerces", "nb_enseignement", "nb_supermarche",
    )
    ages = latest_per_key(
        demographics.select("code_commune", "year", "pct_moins25", "pct_25_64", "pct_65plus"), "code_commune"
    ).drop("year")
    out = latest.join(rail, "code_commune", "left").join(amen, "code_commune", "left").join(ages, "code_commune", "left")
    return out.select(*ENRICHED_COLUMNS)


# ---- national rollups ---------------------------------------------------------------------


def _wm(x: str, w: str, scale: int, digits: int = 2, skip_null_weights: bool = False):
    return F.round(weighted_mean(x, w, digits, skip_null_weights), scale).cast("double")


def modal_classes(enriched: DataFrame) -> DataFrame:
    """Per class attribute, the non-null label carrying the most sales (one row per attribute)."""
    attrs = ["affordability_class", "desserte_class", "niveau_equipement"]
    long = enriched.select(
        "nb_transactions",
        F.explode(F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).alias("label")) for a in attrs])).alias("a"),
    ).select("a.attribute", "a.label", "nb_transactions")
    sums = long.filter(F.col("label").isNotNull()).groupBy("attribute", "label").agg(
        F.sum("nb_transactions").cast("long").alias("n_transactions")
    )
    best = sums.groupBy("attribute").agg(F.max(F.struct("n_transactions", "label")).alias("b"))
    names = enriched.sparkSession.createDataFrame([(a,) for a in attrs], "attribute string")
    return names.join(best, "attribute", "left").select(
        "attribute", F.col("b.label").alias("label"), F.col("b.n_transactions").alias("n_transactions")
    )


def national_headline(enriched: DataFrame, skip_null_weights: bool = False) -> DataFrame:
    """One 'France entière' row: summed counts, weighted means and the modal classes.

    Weighted means keep the weights of null values in the denominator unless
    ``skip_null_weights`` is set.
    """
    snw = skip_null_weights
    head = enriched.agg(
        *[F.max(c).cast("smallint").alias(c) for c in ("year", "insee_ref_year", "revenu_ref_year")],
        F.sum("population").cast("long").alias("population"),
        F.round(weighted_mean("revenu_median", "population", 2, snw), 0).cast("double").alias("revenu_median"),
        _wm("prix_m2_median", "nb_transactions", 1, skip_null_weights=snw).alias("prix_m2_median"),
        _wm("prix_m2_mean", "nb_transactions", 1, skip_null_weights=snw).alias("prix_m2_mean"),
        _wm("surface_median", "nb_transactions", 1, skip_null_weights=snw).alias("surface_median"),
        F.sum("nb_transactions").cast("long").alias("nb_transactions"),
        _wm("affordability_years", "population", 1, skip_null_weights=snw).alias("affordability_years"),
        _wm("m2_par_an", "population", 1, skip_null_weights=snw).alias("m2_par_an"),
        F.sum("nb_gares").cast("long").alias("nb_gares"),
        F.sum("nb_total_equipements").cast("long").alias("nb_total_equipements"),
        F.sum("nb_sante").cast("long").alias("nb_sante"),
        F.sum("nb_commerces").cast("long").alias("nb_commerces"),
        F.sum("nb_enseignement").cast("long").alias("nb_enseignement"),
        F.sum("nb_supermarche").cast("long").alias("nb_supermarche"),
        _wm("pct_moins25", "population", 1, skip_null_weights=snw).alias("pct_moins25"),
        _wm("pct_25_64", "population", 1, skip_null_weights=snw).alias("pct_25_64"),
        _wm("pct_65plus", "population", 1, skip_null_weights=snw).alias("pct_65plus"),
    )
    attrs = ["affordability_class", "desserte_class", "niveau_equipement"]
    # One scalar subquery carrying the three modal labels (the modal aggregate runs once).
    modes = modal_classes(enriched).agg(
        F.struct(*[F.max(F.when(F.col("attribute") == a, F.col("label"))).alias(a) for a in attrs])
    ).scalar()

    def mode(attr: str):
        return modes.getField(attr)

    def unset(name: str, kind: str = "string"):
        """What only a single commune has."""
        return F.lit(None).cast(kind).alias(name)

    return head.select(
        F.lit("FR").alias("code_commune"), "year", F.lit("France entière").alias("nom_commune"),
        F.lit("FR").alias("code_departement"), unset("region"), "population", "insee_ref_year", unset("type_commune"),
        "revenu_median", "revenu_ref_year", "affordability_years", "m2_par_an",
        mode("affordability_class").alias("affordability_class"),
        "prix_m2_median", "prix_m2_mean", "surface_median", "nb_transactions",
        unset("longitude", "double"), unset("latitude", "double"), "nb_gares",
        unset("distance_gare_km", "double"), unset("gare_proche_nom"),
        mode("desserte_class").alias("desserte_class"), mode("niveau_equipement").alias("niveau_equipement"),
        "nb_total_equipements", "nb_sante", "nb_commerces", "nb_enseignement", "nb_supermarche",
        "pct_moins25", "pct_25_64", "pct_65plus",
    )


def national_by_year(city_metrics: DataFrame) -> DataFrame:
    """Sales-weighted yearly series over every commune row with a year."""
    return city_metrics.filter(F.col("year").isNotNull()).groupBy("year").agg(
        _wm("prix_m2_median", "nb_transactions", 1).alias("prix_m2_median"),
        _wm("prix_m2_mean", "nb_transactions", 1).alias("prix_m2_mean"),
        _wm("surface_median", "nb_transactions", 1).alias("surface_median"),
        F.sum("nb_transactions").cast("long").alias("nb_transactions"),
    ).select(F.col("year").cast("smallint").alias("year"), "prix_m2_median", "prix_m2_mean", "surface_median",
             "nb_transactions")


def national_trend(trend: DataFrame) -> DataFrame:
    """Sales-weighted mean of the commune monthly medians, per year and month."""
    return trend.groupBy("year", "month").agg(
        _wm("prix_m2_median", "nb_transactions", 1).alias("prix_m2_median"),
        F.sum("nb_transactions").cast("long").alias("nb_transactions"),
    ).select(F.col("year").cast("smallint").alias("year"), F.col("month").cast("smallint").alias("month"),
             "prix_m2_median", "nb_transactions")


def national_by_type(by_type: DataFrame) -> DataFrame:
    """Sales-weighted price and surface per dwelling type."""
    return by_type.groupBy("type_local").agg(
        _wm("prix_m2_median", "nb_transactions", 1).alias("prix_m2_median"),
        _wm("surface_median", "nb_transactions", 1).alias("surface_median"),
        F.sum("nb_transactions").cast("long").alias("nb_transactions"),
    )


def national_gap(enriched: DataFrame, headline: DataFrame) -> DataFrame:
    """Price gap (%, rounded like ``Math.round``) and affordability gap (years) to the national row.

    The national values enter as one scalar subquery: computed once, then
    used as constants in the projection - no join, no cross product.
    """
    ref = headline.select(F.struct("prix_m2_median", "affordability_years")).scalar()
    ref_price, ref_years = ref.getField("prix_m2_median"), ref.getField("affordability_years")
    v = F.col("prix_m2_median")
    gap = F.when(v.isNull() | ref_price.isNull() | (ref_price == 0), F.lit(None)).otherwise(
        rounded_ratio((cents(v) - cents(ref_price)) * 100, cents(ref_price))
    )
    return enriched.select(
        "code_commune",
        gap.cast("long").alias("price_gap_pct"),
        (F.col("affordability_years") - ref_years).alias("affordability_gap_years"),
    )


# ---- listings and pages -------------------------------------------------------------------

CITY_SORTS = ["prix_m2_median", "nb_transactions", "population", "nom_commune", "affordability_years",
              "revenu_median", "distance_gare_km", "pct_moins25"]
DISTRICT_SORTS = ["code_arrondissement", "prix_m2_median", "nb_transactions", "population",
                  "nom_arrondissement", "affordability_years", "revenu_median"]


def _page_bounds(page: int, size: int) -> tuple[int, int]:
    return max(page - 1, 0) * size, size


def city_listing(enriched: DataFrame, departement: str | None = None, query: str | None = None,
                 sort: str = "prix_m2_median", order: str = "desc", page: int = 1, size: int = 50) -> DataFrame:
    """One page of communes, sorted by an allowed column (nulls last, then code)."""
    size = min(int(size), 40000)
    sort = sort if sort in CITY_SORTS else "prix_m2_median"
    df = filter_cities(enriched, departement, query)
    keys = [nulls_last(sort, order != "asc"), F.col("code_commune").asc()]
    offset, k = _page_bounds(page, size)
    out = top_k(df, keys, k, offset=offset) if k > 0 else df.limit(0).withColumn("position", F.lit(0).cast("long"))
    return out.select(
        "position", "code_commune", "nom_commune", "code_departement", "prix_m2_median", "nb_transactions",
        "population", "affordability_years", "revenu_median", "distance_gare_km", "pct_moins25",
    )


def page_totals(enriched: DataFrame, departement: str | None = None, query: str | None = None,
                page: int = 1, size: int = 50) -> DataFrame:
    """Paging envelope: distinct matching communes, page count and offset."""
    df = filter_cities(enriched, departement, query)
    total = F.count_distinct("code_commune").cast("long")
    pages = F.lit(0).cast("long") if size == 0 else F.ceil(total / F.lit(size)).cast("long")
    return df.agg(
        total.alias("total"),
        F.lit(page).cast("int").alias("page"),
        F.lit(size).cast("int").alias("size"),
        pages.alias("pages"),
        F.lit((page - 1) * size).cast("long").alias("offset"),
    )


def price_listing(by_type: DataFrame, code_commune: str | None = None, type_local: str | None = None,
                  page: int = 1, size: int = 50) -> DataFrame:
    size = min(int(size), 200)
    df = by_type
    if code_commune is not None:
        df = df.filter(F.col("code_commune") == code_commune)
    if type_local is not None:
        df = df.filter(F.col("type_local") == type_local)
    offset, k = _page_bounds(page, size)
    out = top_k(df, [F.col("code_commune").asc_nulls_last(), F.col("type_local").asc_nulls_last()], k, offset=offset)
    return out.select("position", "code_commune", "type_local", "prix_m2_median", "surface_median", "nb_transactions")


def latest_districts(district_metrics: DataFrame) -> DataFrame:
    return latest_per_key(district_metrics, "code_arrondissement").select(*district_metrics.columns)


def district_listing(district_metrics: DataFrame, departement: str | None = None,
                     code_commune_parent: str | None = None, sort: str = "code_arrondissement",
                     order: str = "asc", page: int = 1, size: int = 50) -> DataFrame:
    size = min(int(size), 200)
    sort = sort if sort in DISTRICT_SORTS else "code_arrondissement"
    df = latest_districts(district_metrics)
    if departement is not None:
        df = df.filter(F.col("code_departement") == departement)
    if code_commune_parent is not None:
        df = df.filter(F.col("code_commune_parent") == code_commune_parent)
    offset, k = _page_bounds(page, size)
    out = top_k(df, [nulls_last(sort, order == "desc"), F.col("code_arrondissement").asc()], k, offset=offset)
    return out.select("position", "code_arrondissement", "nom_arrondissement", "code_commune_parent", "year",
                      "prix_m2_median", "nb_transactions", "population", "affordability_years", "revenu_median")


def district_search(district_metrics: DataFrame, query: str, k: int = 8) -> DataFrame:
    """The first ``k`` districts at their latest year whose name contains ``query``; case doesn't matter, accents do."""
    found = latest_districts(district_metrics).filter(F.col("nom_arrondissement").ilike(f"%{query}%"))
    best = top_k(found, [F.col("prix_m2_median").desc_nulls_last(), F.col("code_arrondissement").asc()], k)
    return best.select("position", "code_arrondissement", "nom_arrondissement", "code_commune_parent", "prix_m2_median")


def station_listing(stations: DataFrame, code_commune: str | None = None, departement: str | None = None,
                    page: int = 1, size: int = 200) -> DataFrame:
    size = min(int(size), 2000)
    df = stations.filter(F.col("longitude").isNotNull() & F.col("latitude").isNotNull())
    if code_commune is not None:
        df = df.filter(F.col("code_commune") == code_commune)
    if departement is not None:
        df = df.filter(F.substring("code_commune", 1, 2) == departement)
    offset, k = _page_bounds(page, size)
    out = top_k(df, [F.col("frequentation").desc_nulls_last(), F.col("code_uic").asc()], k, offset=offset)
    return out.select("position", "code_uic", "nom_gare", "code_commune", "segment_drg", "frequentation",
                      "longitude", "latitude")


def full_listing(enriched: DataFrame, sort: str = "prix_m2_median", order: str = "desc") -> DataFrame:
    """Every commune with its 1-based place in the listing order (for exports)."""
    sort = sort if sort in CITY_SORTS else "prix_m2_median"
    return with_position(enriched, [nulls_last(sort, order != "asc"), F.col("code_commune").asc()])


# ---- detail documents ---------------------------------------------------------------------


def city_detail(enriched: DataFrame, city_metrics: DataFrame, trend: DataFrame,
                code_commune: str | None = None) -> DataFrame:
    """Enriched row plus yearly history and monthly trend, oldest first; empty lists, never null."""
    hist = city_metrics.filter(F.col("code_commune").isNotNull()).groupBy("code_commune").agg(
        F.sort_array(F.collect_list(F.struct(
            "year", "prix_m2_median", "prix_m2_mean", "nb_transactions", "affordability_years", "revenu_median"
        ))).alias("history")
    )
    tr = trend.filter(F.col("code_commune").isNotNull()).groupBy("code_commune").agg(
        F.sort_array(F.collect_list(F.struct("year", "month", "prix_m2_median", "nb_transactions"))).alias("trend")
    )
    base = enriched if code_commune is None else enriched.filter(F.col("code_commune") == code_commune)
    out = base.join(hist, "code_commune", "left").join(tr, "code_commune", "left")
    hist_t = hist.schema["history"].dataType
    tr_t = tr.schema["trend"].dataType
    return out.select(
        *ENRICHED_COLUMNS,
        F.coalesce("history", F.array().cast(hist_t)).alias("history"),
        F.coalesce("trend", F.array().cast(tr_t)).alias("trend"),
    )


def district_detail(district_metrics: DataFrame, code: str | None = None) -> DataFrame:
    """Latest district row plus its yearly history with affordability, oldest first."""
    df = district_metrics if code is None else district_metrics.filter(F.col("code_arrondissement") == code)
    hist = df.groupBy("code_arrondissement").agg(
        F.sort_array(F.collect_list(F.struct(
            "year", "prix_m2_median", "nb_transactions", "affordability_years", "affordability_class"
        ))).alias("history")
    )
    return latest_districts(df).join(hist, "code_arrondissement", "left")
