"""Mixing sources to target weights by Poisson replication."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terroir.llm.tables import unused_name

#: Source tables up to this many rows are sent to every executor; larger ones are joined by a shuffle.
BROADCAST_SOURCES = 100_000


def repetition_rates(docs: DataFrame, weights: dict[str, float] | None = None, exponent: float = 0.5) -> DataFrame:
    """``(source, rate)``: how often each document of a source must appear on average.

    A source's target is its share of ``weights`` (sources without a weight get none); without ``weights`` it
    is in proportion to its characters to the power ``exponent``, which lifts small sources.  The targets sum
    to the characters of ``docs``, so the mixture is as large as its input.
    """
    size = F.sum(F.length(F.coalesce("text", F.lit(""))) + 1).cast("double")
    sizes = docs.groupBy("source").agg(size.alias("size"))
    if weights is None:
        weight = F.pow("size", F.lit(exponent))
    else:
        given = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair]) if weights else F.lit(None).cast("map<string,double>")
        weight = F.coalesce(given[F.col("source")].cast("double"), F.lit(0.0))
    sizes = sizes.withColumn("weight", weight)
    total = sizes.agg(F.sum("size").alias("all"), F.sum("weight").alias("weights"))
    rate = F.when(F.col("weights") > 0, F.col("weight") / F.col("weights") * F.col("all") / F.col("size")).otherwise(0.0)
    return sizes.crossJoin(F.broadcast(total)).select("source", rate.alias("rate"))


def poisson_count(rate: Column, uniform: Column) -> Column:
    """The smallest count whose Poisson probability, summed from 0, exceeds ``uniform`` (in [0, 1)).

    Rates are split into steps of at most 500, whose first term is not yet 0 in double precision; sums of
    Poisson counts are Poisson counts of the summed rate.  Further steps use further digits of ``uniform``.
    """

    def one(part: Column, u: Column) -> Column:
        start = F.struct(F.exp(-part).alias("term"), F.exp(-part).alias("below"), F.lit(0).cast("long").alias("count"))
        # 12 standard deviations and 30 above the mean, the tail is below the last digit of a double
        last = F.ceil(part + 12 * F.sqrt(part) + 30)

        def step(state: Column, k: Column) -> Column:
            term = state["term"] * part / k
            more = state["below"] <= u
            return F.struct(term.alias("term"), (state["below"] + term).alias("below"), (state["count"] + more.cast("long")).alias("count"))

        return F.aggregate(F.sequence(F.lit(1).cast("long"), last), start, step, lambda state: state["count"])

    parts = F.greatest(F.ceil(rate / 500), F.lit(1))
    return F.aggregate(
        F.sequence(F.lit(0).cast("long"), parts - 1),
        F.lit(0).cast("long"),
        lambda total, i: total + one(rate / parts, F.when(i == 0, uniform).otherwise(_uniform(uniform, i))),
    )


def _uniform(*parts: Column) -> Column:
    """A number in [0, 1) that depends on ``parts`` alone."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / F.lit(float(2**53))


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, exponent: float = 0.5, seed: int = 1) -> DataFrame:
    """``docs`` with each document repeated to meet the targets of its source, in random order.

    A document's count is drawn from a Poisson distribution whose mean is the rate of
    :func:`repetition_rates`; the draw depends on ``doc_id``, the text and ``seed`` alone, so a lost task gives the
    same rows again.  All columns stay as they are.  A null source is a source of its own (with ``weights`` it has
    none), null and empty texts count as one character, and repeated rows share one draw.
    """
    source, rate, text, count, copy, order = (unused_name(docs, name) for name in ("_source", "_rate", "_text", "_count", "_copy", "_order"))
    rates = repetition_rates(docs, weights, exponent).toDF(source, rate)
    rates = F.broadcast(rates) if rates.count() <= BROADCAST_SOURCES else rates
    drawn = docs.join(rates, docs["source"].eqNullSafe(rates[source])).withColumn(text, F.xxhash64("text"))
    drawn = drawn.withColumn(count, poisson_count(F.col(rate), _uniform(F.col("doc_id"), F.col(text), F.lit(seed)))).filter(F.col(count) > 0)
    copies = drawn.withColumn(copy, F.explode(F.sequence(F.lit(1).cast("long"), F.col(count))))
    # the text takes part, so that rows without an id spread as well
    copies = copies.withColumn(order, F.xxhash64("doc_id", text, copy, F.lit(math.pi), F.lit(seed)))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return copies.repartition(parts, order).sortWithinPartitions(order).select(*[docs[c] for c in docs.columns])
