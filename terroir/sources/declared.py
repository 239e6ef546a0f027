"""Declared sources: a small spec naming where a table lives, Parquet by default or a JDBC table."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


@dataclass(frozen=True)
class SourceSpec:
    """Where to read one table from.

    ``format`` is ``"parquet"`` (``path``) or ``"jdbc"`` (``url``, ``table``
    and optional ``properties``).  A JDBC read can be split into parallel
    range queries with ``partition_column`` and its bounds.
    """

    format: str = "parquet"
    path: str | None = None
    url: str | None = None
    table: str | None = None
    properties: dict = field(default_factory=dict)
    schema: T.StructType | None = None
    partition_column: str | None = None
    lower_bound: int | None = None
    upper_bound: int | None = None
    num_partitions: int | None = None


def declared_source(spark: SparkSession, spec: SourceSpec) -> DataFrame:
    if spec.format == "parquet":
        reader = spark.read if spec.schema is None else spark.read.schema(spec.schema)
        return reader.parquet(spec.path)
    if spec.format == "jdbc":
        if spec.partition_column is not None:
            return spark.read.jdbc(spec.url, spec.table, column=spec.partition_column, lowerBound=spec.lower_bound,
                                   upperBound=spec.upper_bound, numPartitions=spec.num_partitions,
                                   properties=spec.properties)
        return spark.read.jdbc(spec.url, spec.table, properties=spec.properties)
    raise ValueError(f"unknown source format: {spec.format}")
