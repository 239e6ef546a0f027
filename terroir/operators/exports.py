"""Exports: the JSON commune feed, the district comparison table and its semicolon CSV."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terroir.functions.labels import affordability_rank
from terroir.operators.ordering import with_position
from terroir.operators.serving import ENRICHED_COLUMNS, full_listing, latest_districts


def city_feed(enriched: DataFrame, sort: str = "prix_m2_median", order: str = "desc") -> DataFrame:
    """One JSON object per commune (all fields, nulls written as null), numbered in listing order."""
    listed = full_listing(enriched, sort, order)
    obj = F.to_json(F.struct(*[F.col(c) for c in ENRICHED_COLUMNS]), {"ignoreNullFields": "false"})
    return listed.select("position", "code_commune", obj.alias("json"))


COMPARISON_COLUMNS = ["nom", "prix_m2_median", "surface_median", "revenu_median", "population", "nb_transactions",
                      "affordability_years", "m2_par_an", "affordability_class"]
# Header of the comparison CSV, in column order.
COMPARISON_HEADER = ["Arrondissement", "Prix médian €/m²", "Surface méd.", "Revenu médian", "Population",
                     "Transactions", "Années de revenu", "m² / an", "Abordabilité"]


def short_district_name(c: Column) -> Column:
    """Drop a trailing 'Arrondissement' (any case) and the spaces before it."""
    return F.regexp_replace(c, r"(?i)\s*arrondissement$", "")


def district_comparison(district_metrics: DataFrame, departement: str = "75", query: str | None = None,
                        sort: str = "prix_m2_median", order: str = "desc") -> DataFrame:
    """Nine-column comparison of the latest district rows, filtered and sorted on any column.

    Names sort by French collation, classes by their rank (unknown 99);
    nulls are last in either direction and ties keep the code order.
    """
    df = latest_districts(district_metrics).withColumn("nom", short_district_name(F.col("nom_arrondissement")))
    if departement != "all":
        df = df.filter(F.col("code_departement") == departement)
    if query is not None and query.strip():
        df = df.filter(F.lower("nom").contains(query.strip().lower()))
    sort = sort if sort in COMPARISON_COLUMNS else "prix_m2_median"
    if sort == "nom":
        key = F.collate(F.col("nom"), "fr")
    elif sort == "affordability_class":
        key = F.when(F.col("affordability_class").isNotNull(), affordability_rank("affordability_class"))
    else:
        key = F.col(sort)
    key = key.desc_nulls_last() if order == "desc" else key.asc_nulls_last()
    ranked = with_position(df, [key, F.col("code_arrondissement").asc()])
    return ranked.select("position", "code_arrondissement", *COMPARISON_COLUMNS)


def _number_text(c: Column) -> Column:
    """Shortest decimal text of a number, without a trailing '.0' and without exponent."""
    plain = F.regexp_replace(c.cast("string"), r"\.0$", "")
    wide = F.regexp_replace(F.regexp_replace(c.cast("decimal(38,10)").cast("string"), "0+$", ""), r"\.$", "")
    return F.when(c.isNull(), F.lit("")).when(F.abs(c.cast("double")) < 1e7, plain).otherwise(wide)


def _csv_cell(text: Column) -> Column:
    needs_quotes = text.rlike('["\n,;]')
    return F.when(needs_quotes, F.concat(F.lit('"'), F.regexp_replace(text, '"', '""'), F.lit('"'))).otherwise(text)


def comparison_csv_lines(comparison: DataFrame) -> DataFrame:
    """Header line (line 0) and one ';'-separated line of sort values per comparison row."""
    cells = [F.coalesce(F.col("nom"), F.lit(""))]
    for c in COMPARISON_COLUMNS[1:-1]:
        cells.append(_number_text(F.col(c)))
    cells.append(F.when(F.col("affordability_class").isNull(), F.lit(""))
                 .otherwise(affordability_rank("affordability_class").cast("string")))
    body = comparison.select(F.col("position").alias("line_no"),
                             F.concat_ws(";", *[_csv_cell(c) for c in cells]).alias("line"))
    header = comparison.sparkSession.createDataFrame([(0, ";".join(COMPARISON_HEADER))], "line_no bigint, line string")
    return header.unionByName(body)
