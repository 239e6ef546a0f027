"""Unit prices of a year's sales, estimated from the sales of the years before."""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terroir.session import shared_root

#: What shifts a price within its commune: size, rooms (one for each 25 square metres where unknown) and date.
TRAITS = {
    "size": "ln(surface_reelle_bati)",
    "rooms": "ln(1 + greatest(0, coalesce(nombre_pieces_principales, surface_reelle_bati / 25)))",
    "years": "datediff(date_mutation, make_date({year}, 1, 1)) / 365.25",
}
#: How far the log price is expected to move with one unit of a trait; holds back slopes learned from few sales.
EXPECTED_SLOPE = 0.1
#: From wide to narrow; a place with few sales stays close to the wider one's prices.
PLACES = [["code_departement"], ["code_commune"], ["code_commune", "type_local"]]


def estimate_unit_prices(sales: DataFrame, year: int) -> DataFrame:
    """Estimated unit price of every sale of ``year``, learned from all earlier sales.

    The log price is a national level, plus what the department, the commune and its dwelling type add, plus the traits
    times their slopes.  What a place adds is its mean deviation, shrunk by how much such places differ from each other
    compared with the sales within them.  Unknown or unseen places add nothing, so every sale gets an estimate; without
    earlier sales there are no rows.

    One pass over the earlier sales sums counts, values and products per commune and type.  All learning works on that
    table, which grows with the number of communes only; the driver sees a few totals.
    """
    names = [*TRAITS, "price"]
    traits = {name: F.expr(text.format(year=int(year))) for name, text in TRAITS.items()}
    known = sales.filter(F.col("year") < year).withColumns({**traits, "price": F.ln("prix_m2")})
    pairs = list(combinations_with_replacement(names, 2))
    shared_root(sales.sparkSession)
    groups = known.groupBy("code_departement", "code_commune", "type_local").agg(
        F.count("*").alias("n"), *[F.sum(a).alias(a) for a in names], *[F.sum(F.col(a) * F.col(b)).alias(f"{a}_{b}") for a, b in pairs]
    ).checkpoint()

    within = [F.sum(F.col(f"{a}_{b}") - F.col(a) * F.col(b) / F.col("n")).alias(f"{a}_{b}") for a, b in pairs]
    total = groups.agg(F.count("*").alias("groups"), F.sum("n").alias("n"), *within).first()
    scatter = np.zeros((len(names), len(names)))
    for a, b in pairs if total.n else []:
        scatter[names.index(a), names.index(b)] = scatter[names.index(b), names.index(a)] = total[f"{a}_{b}"]
    freedom = max(1, (total.n or 0) - total.groups)
    held_back = np.eye(len(TRAITS)) * max(scatter[-1, -1] / freedom, 1e-9) / EXPECTED_SLOPE ** 2
    slopes = np.linalg.solve(scatter[:-1, :-1] + held_back, scatter[:-1, -1])
    noise = float(scatter[-1, -1] - slopes @ scatter[:-1, -1]) / freedom
    by_traits = sum(F.col(name) * float(slope) for name, slope in zip(TRAITS, slopes))

    left = groups.select("code_departement", "code_commune", "type_local", "n", (F.col("price") - by_traits).alias("left"))
    level = left.agg(F.sum("left") / F.sum("n")).first()[0]
    estimated = sales.filter(F.col("year") == year).withColumns(traits).withColumn("log_price", F.lit(level).cast("double") + by_traits)
    left = left.withColumn("left", F.col("left") - F.col("n") * F.lit(level).cast("double"))
    for place in PLACES:
        sums = left.dropna(subset=place).groupBy(*place).agg(F.sum("n").alias("n_place"), F.sum("left").alias("left_place"))
        spread = sums.agg(F.sum("n_place").alias("n"), F.count("*").alias("places"), F.sum(F.col("left_place") ** 2 / F.col("n_place")).alias("squares")).first()
        between = max(0.0, (spread.squares - spread.places * noise) / spread.n) if spread.n else 0.0
        adds = F.lit(0.0) if between == 0 else F.col("left_place") * between / (F.col("n_place") * between + max(noise, 0.0))
        effects = sums.select(*place, adds.alias("adds"))
        left = left.join(effects, place, "left").withColumn("left", F.col("left") - F.col("n") * F.coalesce("adds", F.lit(0.0))).drop("adds")
        estimated = estimated.join(effects, place, "left").withColumn("log_price", F.col("log_price") + F.coalesce("adds", F.lit(0.0))).drop("adds")
    return estimated.filter("log_price is not null").select("id_mutation", "prix_m2", F.exp("log_price").alias("estimated_prix_m2"))
