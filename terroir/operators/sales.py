"""Cleaning raw property sale rows into one priced dwelling per sale."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from terroir.functions.codes import pad_code

RESIDENTIAL_TYPES = ["Maison", "Appartement"]
MIN_SURFACE = 9.0
MIN_PRICE_M2 = 500.0
MAX_PRICE_M2 = 20000.0

SALES_SILVER_COLUMNS = [
    "id_mutation", "date_mutation", "year", "month", "code_commune", "code_departement",
    "nom_commune", "type_local", "surface_reelle_bati", "nombre_pieces_principales",
    "valeur_fonciere", "prix_m2", "longitude", "latitude",
]


# What cleaning reads of a raw row.
CLEANED_COLUMNS = [
    "id_mutation", "date_mutation", "nature_mutation", "valeur_fonciere", "code_commune", "nom_commune", "code_departement",
    "type_local", "surface_reelle_bati", "nombre_pieces_principales", "longitude", "latitude",
]


def parse_number(c: str) -> Column:
    """Decimal text to double; unparsable text (``N/A``, ``45,5``) gives null."""
    return F.col(c).try_cast("double")


def residential_condition() -> Column:
    """A sale (exactly 'Vente') of a house or a flat; case and spaces matter."""
    return (F.col("nature_mutation") == "Vente") & F.col("type_local").isin(RESIDENTIAL_TYPES)


def residential_sales(raw: DataFrame) -> DataFrame:
    """Rows of residential sales (filtered before any shuffle, so the filter reaches the scan)."""
    return raw.filter(residential_condition())


def single_dwelling_sales(df: DataFrame) -> DataFrame:
    """Keep sales having exactly one residential row, so the repeated total price
    belongs to a single surface.  An exact repeated row counts twice.

    One hash shuffle on ``id_mutation``; a sale spans at most a few hundred
    rows, so no partition of this window can grow with the data.
    """
    n = F.count(F.lit(1)).over(Window.partitionBy("id_mutation"))
    return df.withColumn("_rows_in_sale", n).filter(F.col("_rows_in_sale") == 1).drop("_rows_in_sale")


def parse_numbers(df: DataFrame) -> DataFrame:
    """Value, surface and position as doubles, rooms as the integer part; ``prix_m2`` at 2 dp (half up)."""
    parsed = (
        df.withColumn("valeur_fonciere", parse_number("valeur_fonciere"))
        .withColumn("surface_reelle_bati", parse_number("surface_reelle_bati"))
        .withColumn("longitude", parse_number("longitude"))
        .withColumn("latitude", parse_number("latitude"))
        .withColumn("nombre_pieces_principales", parse_number("nombre_pieces_principales").try_cast("int"))
    )
    return parsed.withColumn("prix_m2", F.round(F.try_divide(F.col("valeur_fonciere"), F.col("surface_reelle_bati")), 2))


def priced_condition(min_surface: float = MIN_SURFACE, min_price: float = MIN_PRICE_M2,
                     max_price: float = MAX_PRICE_M2) -> Column:
    """Surface above the minimum, positive value, unit price inside the plausible band."""
    return ((F.col("surface_reelle_bati") > min_surface) & (F.col("valeur_fonciere") > 0)
            & F.col("prix_m2").between(min_price, max_price))


def unit_price_band(df: DataFrame, min_surface: float = MIN_SURFACE, min_price: float = MIN_PRICE_M2,
                    max_price: float = MAX_PRICE_M2) -> DataFrame:
    """Parse the numbers, price per square metre (2 dp, half away from zero), plausible band only."""
    return parse_numbers(df).filter(priced_condition(min_surface, min_price, max_price))


def normalize_sales(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Pad codes, parse ``yyyy-MM-dd`` dates (else null), derive year and month, project the Silver columns."""
    date = F.try_to_date(F.col("date_mutation"), "yyyy-MM-dd")
    return df.select(
        "id_mutation",
        date.alias("date_mutation"),
        F.year(date).alias("year"),
        F.month(date).alias("month"),
        pad_code("code_commune").alias("code_commune"),
        "code_departement",
        "nom_commune",
        "type_local",
        "surface_reelle_bati",
        "nombre_pieces_principales",
        "valeur_fonciere",
        "prix_m2",
        "longitude",
        "latitude",
        *keep,
    )


def clean_sales(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Silver sales: residential filter, single-dwelling sales, price band, normalisation - in that order.

    The single-dwelling step runs before the numeric bounds, so a sale with two
    dwellings disappears even when one of them would fail the bounds.  After it
    every ``id_mutation`` has one row, so no further de-duplication (and no
    extra shuffle) is needed.  ``keep`` names extra input columns carried
    through unchanged (such as the source file key).
    """
    return normalize_sales(unit_price_band(single_dwelling_sales(residential_sales(raw.select(*CLEANED_COLUMNS, *keep)))), keep)


def clean_sales_counted(raw: DataFrame, keep: tuple[str, ...] = ()) -> tuple[DataFrame, Observation, Observation]:
    """:func:`clean_sales` with input and output row counts observed while the result is written.

    The counts are filled by the action that consumes the result (no extra
    scan); read them with ``rows_in.get["rows"]`` after the write.
    """
    rows_in, rows_out = Observation("sales_rows_in"), Observation("sales_rows_out")
    counted = raw.observe(rows_in, F.count(F.lit(1)).alias("rows"))
    return clean_sales(counted, keep).observe(rows_out, F.count(F.lit(1)).alias("rows")), rows_in, rows_out


def cleaning_yield(raw: DataFrame) -> DataFrame:
    """Rows kept at each cleaning step, per source file (year, departement), with the median unit price.

    Raw rows, residential rows, rows of single-dwelling sales, priced rows
    (the cleaned table), split into houses and flats.  One window over the
    raw rows and one aggregate; the predicates are those of the cleaning.
    """
    res = F.coalesce(residential_condition(), F.lit(False))
    per_sale = F.sum(res.cast("int")).over(Window.partitionBy("id_mutation"))
    flagged = parse_numbers(raw.withColumn("_res", res).withColumn("_single", res & (per_sale == 1)))
    kept = F.col("_single") & F.coalesce(priced_condition(), F.lit(False))
    flagged = flagged.withColumn("_kept", kept)
    return flagged.groupBy("year", "departement").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if("_res").alias("residential_rows"),
        F.count_if("_single").alias("single_dwelling_rows"),
        F.count_if("_kept").alias("cleaned_rows"),
        F.count_if(F.col("_kept") & (F.col("type_local") == "Appartement")).alias("flats"),
        F.count_if(F.col("_kept") & (F.col("type_local") == "Maison")).alias("houses"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY prix_m2) FILTER (WHERE _kept)").alias("prix_m2_median"),
    )
