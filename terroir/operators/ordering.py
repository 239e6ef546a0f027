"""Total orders, 1-based positions and pages without funnelling rows through one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terroir.session import shared_root


def with_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add the 1-based place of each row in the total order ``order``.

    The rows are range-partitioned on the order and each row is tagged with
    its partition; a reliable checkpoint (in the shared checkpoint folder)
    pins that tagging, so the per-partition row counts and the numbering
    inside each partition are computed from the same rows.  Each row's place
    is its number inside its partition plus the rows of all earlier
    partitions (a table with one row per partition).  No single task ever
    holds the whole input, unlike a window without ``partitionBy``.
    ``order`` must be a total order (end it with a key).
    """
    shared_root(df.sparkSession)
    tagged = df.repartitionByRange(*order).withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True)
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_off"),
    )
    local = F.row_number().over(Window.partitionBy("_pid").orderBy(*order))
    out = tagged.withColumn("_local", local).join(F.broadcast(offsets), "_pid")
    out = out.withColumn(name, (F.col("_off") + F.col("_local")).cast("long"))
    return out.drop("_pid", "_local", "_off")


def top_k(df: DataFrame, order: list[Column], k: int, name: str = "position", offset: int = 0) -> DataFrame:
    """Rows ``offset+1 .. offset+k`` of the total order, numbered from ``offset+1``.

    ``orderBy().limit()`` plans as a distributed top-k (each task keeps its
    best ``offset+k`` rows), so only ``offset+k`` rows are ever merged.
    """
    best = df.orderBy(*order).limit(offset + k)
    numbered = best.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("long"))
    return numbered.filter(F.col(name) > offset)


def nulls_last(c: str, descending: bool) -> Column:
    return F.col(c).desc_nulls_last() if descending else F.col(c).asc_nulls_last()
