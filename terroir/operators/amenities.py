"""Amenity counts per commune by domain and key facility, with the equipment level."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terroir.functions.codes import DISTRICT_PARENTS, rollup_code
from terroir.functions.labels import equipment_level

# Facility domain -> output column.
DOMAIN_COLUMNS = {
    "A": "nb_services", "B": "nb_commerces", "C": "nb_enseignement", "D": "nb_sante",
    "E": "nb_transport", "F": "nb_sport_culture", "G": "nb_tourisme",
}
# Key facilities -> facility type codes: doctor, pharmacy, school, supermarket, bakery.
KEY_FACILITIES = {
    "nb_medecin": ["D265"],
    "nb_pharmacie": ["D307"],
    "nb_ecole": ["C107", "C108", "C109"],
    "nb_supermarche": ["B104", "B105"],
    "nb_boulangerie": ["B207"],
}


def _sum_when(cond: Column) -> Column:
    return F.coalesce(F.sum(F.when(cond, F.col("nb"))), F.lit(0)).cast("int")


def amenity_pivot(facilities: DataFrame, drop_parent_rows: bool = False,
                  latest_vintage_only: bool = False) -> DataFrame:
    """Gold ``commune_equipements``: one row per commune (districts rolled up, vintages added).

    One aggregate of conditional sums: the domain and key-facility groups
    overlap, so this is not a pivot.  Partial sums run before the shuffle.
    By default a parent city's own rows and its districts' rows both add up,
    and so do several vintages; ``drop_parent_rows`` keeps only the district
    rows of Paris, Lyon and Marseille, ``latest_vintage_only`` keeps only the
    latest vintage of each commune.
    """
    if drop_parent_rows:
        parents = [parent for _, parent, _ in DISTRICT_PARENTS]
        facilities = facilities.filter(~F.col("code_insee").isin(parents))
    if latest_vintage_only:
        rolled_code = rollup_code("code_insee")
        latest = facilities.groupBy(rolled_code.alias("_c")).agg(F.max("year").alias("_y"))
        facilities = facilities.join(latest, (rolled_code == F.col("_c")) & (F.col("year") == F.col("_y")),
                                     "left_semi")
    rolled = facilities.withColumn("code_commune", rollup_code("code_insee"))
    aggs = [F.max("year").cast("smallint").alias("year")]
    aggs += [_sum_when(F.col("facility_dom") == d).alias(name) for d, name in DOMAIN_COLUMNS.items()]
    aggs += [_sum_when(F.lit(True)).alias("nb_total")]
    aggs += [_sum_when(F.col("facility_type").isin(types)).alias(name) for name, types in KEY_FACILITIES.items()]
    df = rolled.groupBy("code_commune").agg(*aggs)
    present = sum((F.col(name) > 0).cast("int") for name in KEY_FACILITIES)
    return df.withColumn("niveau_equipement", equipment_level(present))
