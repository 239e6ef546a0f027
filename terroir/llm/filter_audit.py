"""What each of several document filters removes, keeps and repeats, under every order in which they can be applied."""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WORDS = r"[\x20\x09-\x0D]+"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

_AUDIT = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
    "good_lost long, toxic_lost long, shapley long"
)


def text_failures(text: Column) -> dict[str, Column]:
    """The filters that look at one text: too short (A), repetitive (B), shouting (C), with markup signs (D)."""
    said = F.array_remove(F.split(text, _WORDS), "")
    return {
        "A": F.size(said) < 200,
        "B": 100 * F.size(F.array_distinct(said)) < 50 * F.size(said),
        "C": 100 * (F.length(text) - F.length(F.translate(text, _CAPITALS, ""))) > 2 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part, failed, n, good, toxic``: documents of each source by the set of filters that they fail.

    ``failed`` has a bit for each filter, A the lowest.  E, the last, fails for every row whose text a row with a
    smaller ``doc_id`` has too; among rows that repeat the smallest id one passes, and rows without an id come last.
    Copies of a text are counted before they move, so a text of any number of copies is a few rows of its group.
    """
    text = F.coalesce("text", F.lit(""))
    failures = text_failures(F.col("text")).values()
    bits = sum((F.when(fails, F.lit(1 << i)).otherwise(0) for i, fails in enumerate(failures)), F.lit(0))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("source", F.lit("")).alias("part"), text.alias("text"))
    rows = rows.select("doc_id", "part", bits.alias("failed"), F.unhex(F.sha2(F.col("text").cast("binary"), 256)).alias("digest"))
    marks = [F.max(F.coalesce(F.col(name) == 1, F.lit(False)).cast("long")).alias(name) for name in ("quality", "toxic")]
    marked = rows.join(labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(*marks), "doc_id", "left")
    marked = marked.na.fill(0, ["quality", "toxic"])
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "part", "quality", "toxic")
    copies = marked.groupBy("digest", "failed", "part", "quality", "toxic").agg(F.count("*").alias("n"), F.min(place).alias("place"))
    first = copies.groupBy("digest").agg(F.min("place").alias("first"))
    copies = copies.join(first, "digest").withColumn("passes", (F.col("place") == F.col("first")).cast("long"))
    last = 1 << len(failures)
    parted = F.explode(
        F.array(
            F.struct(F.col("failed").alias("failed"), F.col("passes").alias("n")),
            F.struct((F.col("failed") + last).alias("failed"), (F.col("n") - F.col("passes")).alias("n")),
        )
    )
    parted = copies.select("part", "quality", "toxic", parted.alias("f")).select("part", "quality", "toxic", "f.*")
    counts = [F.sum(F.col("n") * F.col(name)).alias(alias) for name, alias in (("quality", "good"), ("toxic", "toxic"))]
    return parted.groupBy("part", "failed").agg(F.sum("n").alias("n"), *counts)


def removal_steps(filters: int) -> tuple[np.ndarray, np.ndarray]:
    """All orders of the filters, and for each order and set of failed filters the step (from 1) that removes a document.

    This is the min-plus product of two matrices: the place of every filter in every order (the inverse permutation),
    and for every set 0 where a filter fails and infinity where it passes.  Sets that nothing removes have infinity.
    """
    orders = np.array(list(permutations(range(filters))))
    place = np.argsort(orders, axis=1) + 1.0
    fails = np.arange(1 << filters)[:, None] >> np.arange(filters) & 1
    passes = np.where(fails == 1, 0.0, np.inf)
    return orders, (place[:, None, :] + passes[None, :, :]).min(2)


def _audited(part: pa.Table, names: str) -> pa.Table:
    """The audit of one source from its failure counts."""
    filters, sets = len(names), 1 << len(names)
    orders, removed_at = removal_steps(filters)
    counts = np.zeros((3, sets), np.int64)
    counts[:, part["failed"].to_numpy()] = [part[name].to_numpy() for name in ("n", "good", "toxic")]
    order, failed = np.nonzero(np.isfinite(removed_at))
    step = removed_at[order, failed].astype(np.int64) - 1
    lost = np.zeros((3, len(orders), filters), np.int64)
    for weight, out in zip(counts, lost):
        np.add.at(out, (order, step), weight[failed])
    fails = np.arange(sets)[:, None] >> np.arange(filters) & 1
    steps = np.arange(1, filters + 1)
    own = fails.T[orders]  # order, step, set: does the step's filter fail?
    redundant = (own * (removed_at[:, None, :] < steps[None, :, None])) @ counts[0]
    only = counts[0][1 << np.arange(filters)]
    total = np.zeros(filters, np.int64)
    np.add.at(total, orders, lost[0])
    columns = [counts[0].sum() - np.cumsum(lost[0], axis=1), lost[0], redundant, only[orders], lost[1], lost[2], total[orders]]
    rows = len(orders) * filters
    return pa.table(
        {
            "part": pa.array([part["part"][0].as_py()] * rows, pa.string()),
            "filter_order": np.repeat(["".join(names[i] for i in order) for order in orders], filters),
            "step": np.tile(steps, len(orders)).astype(np.int32),
        }
        | {name: c.ravel() for name, c in zip(("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"), columns)}
    )


def audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per source (a null source: ''), order of the filters A to E, and step of that order.

    ``kept`` documents are left after the step, which ``removed`` some; ``redundant`` fail its filter but were removed
    earlier; ``unique_fails`` fail that filter alone.  ``good_lost`` and ``toxic_lost`` are the removed ones that
    ``labels`` mark with ``quality`` or ``toxic`` 1; a document that ``labels`` name twice has a mark if either row does.
    ``shapley`` is the sum, over all orders, of what the filter removes.  A null text is empty; an empty table gives no
    rows.  ``docs`` needs ``doc_id``, ``text`` and ``source``; other columns are ignored.
    """
    return failure_counts(docs, labels).groupBy("part").applyInArrow(lambda part: _audited(part, "ABCDE"), _AUDIT)
