"""Project tables stored as one Parquet dataset per table under a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from terroir.session import path_exists
from terroir.sources.schemas import RAW_TABLES


class SourceTables:
    """Reads ``<folder>/<name>.parquet`` with the table's fixed schema.

    Only columns that a query selects are read: Catalyst prunes the scan to
    them and pushes filters into the Parquet reader.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        reader = self.spark.read
        schema = RAW_TABLES.get(name)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(name))

    def exists(self, name: str) -> bool:
        return path_exists(self.spark, self.path(name))

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_TABLES:
            return self.read(name)
        raise AttributeError(name)
