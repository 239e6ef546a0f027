"""The cleaned sales table kept true to a landing folder whose files arrive, are corrected and get damaged.

Each micro-batch notes every copy that arrived, with its time, digest and whether it can be read, and keeps the
residential rows of the readable ones.  A key's file is its latest readable copy, whatever the order of arrival.  Where
that changes, the sales in its old and its new rows are cleaned again, together with their rows in other files, and
replaced in whichever partitions they lie.

Both notes are stored by batch, so a batch that runs again after a stop writes the same and leads to the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terroir.operators.sales import CLEANED_COLUMNS, clean_sales, residential_sales
from terroir.plans.sales_table import FILE_KEY, replace_files
from terroir.session import path_exists
from terroir.sources.landing import SALE_FILE, copy_order, count_sales, sale_rows
from terroir.sources.schemas import LANDING_OBJECTS, SALES_SILVER

_COPIES = "object_key string, modified_at timestamp, sha256 string, record_count long, batch long"
_COPY = ["object_key", "modified_at", "sha256"]
_ROWS = "object_key string, modified_at timestamp, sha256 string, " + ", ".join(f"{c} string" for c in CLEANED_COLUMNS) + ", batch long"


class LandedSales:
    """The tables under ``root``: ``sales`` (cleaned), ``copies`` (all that arrived) and ``rows`` (residential sale rows)."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root.rstrip("/")

    def _read(self, table: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.root}/{table}")

    def _write(self, df: DataFrame, table: str, batch: int) -> None:
        """Store what a batch gives; running the batch again replaces it."""
        df.write.mode("overwrite").parquet(f"{self.root}/{table}/batch={batch}")

    def sales(self) -> DataFrame:
        """The cleaned sales with their fixed schema; empty before the first file."""
        if not path_exists(self.spark, f"{self.root}/sales"):
            return self.spark.createDataFrame([], SALES_SILVER)
        return self.spark.read.schema(SALES_SILVER).parquet(f"{self.root}/sales").select(*SALES_SILVER.fieldNames())

    def unreadable(self) -> DataFrame:
        """Key and arrival time of every copy that could not be read."""
        if not path_exists(self.spark, f"{self.root}/copies"):
            return self.spark.createDataFrame([], "object_key string, modified_at timestamp")
        return self._read("copies", _COPIES).filter("record_count is null").select("object_key", "modified_at").distinct()

    def _files(self, upto: int) -> DataFrame:
        """The latest readable copy of every key among the batches up to ``upto``, and the first batch with it, which holds its rows."""
        seen = self._read("copies", _COPIES).filter((F.col("batch") <= upto) & F.col("record_count").isNotNull())
        latest = seen.groupBy("object_key").agg(F.max(F.struct("modified_at", "sha256", (-F.col("batch")).alias("first"))).alias("c"))
        return latest.select("object_key", "c.modified_at", "c.sha256", (-F.col("c.first")).alias("batch"))

    def add(self, arrived: DataFrame, batch: int) -> None:
        """Take in one batch of file copies."""
        arrived = arrived.filter(F.col("object_key").rlike(SALE_FILE))
        files = arrived.select("object_key", copy_order().alias("o"), "content").select("object_key", "o.*", "content")
        self._write(count_sales(files), "copies", batch)
        now, before = self._files(batch), self._files(batch - 1)
        # one row per file of the folder at most: years times departments
        changed = F.broadcast(now.join(before, _COPY, "left_anti"))
        fresh = files.join(changed.select(*_COPY), _COPY, "left_semi").dropDuplicates(_COPY)
        self._write(residential_sales(sale_rows(fresh.select(*_COPY, "content"), CLEANED_COLUMNS)), "rows", batch)

        rows = self._read("rows", _ROWS)
        versions = now.select(*_COPY, "batch").join(changed.select("object_key"), "object_key", "left_semi")
        versions = versions.union(before.select(*_COPY, "batch").join(changed.select("object_key"), "object_key", "left_semi"))
        touched = rows.join(F.broadcast(versions), [*_COPY, "batch"], "left_semi").select("id_mutation").distinct()
        touched_path = f"{self.root}/touched"
        touched.write.mode("overwrite").parquet(touched_path)
        touched = self.spark.read.schema("id_mutation string").parquet(touched_path)
        current = rows.join(F.broadcast(now), [*_COPY, "batch"], "left_semi").join(touched, "id_mutation", "left_semi")
        source = [F.regexp_extract("object_key", SALE_FILE, i).alias(name) for i, name in enumerate(FILE_KEY, 1)]
        cleaned = clean_sales(current.select(*CLEANED_COLUMNS, *source), tuple(FILE_KEY))
        replace_files(cleaned, f"{self.root}/sales", touched)


def refresh_landed_sales(spark: SparkSession, landing: str, root: str, max_files_per_trigger: int | None = None) -> LandedSales:
    """Take in what has arrived in the ``landing`` table since the last call, then stop.

    ``landing`` is a folder of Parquet files that only grows, or one file.  Progress is kept under ``root``.
    """
    table = LandedSales(spark, root)
    landing = landing.rstrip("/")
    landing = f"{landing[:-1]}[{landing[-1]}]"  # streams read a single file only through a pattern
    arrivals = spark.readStream.schema(LANDING_OBJECTS)
    if max_files_per_trigger:
        arrivals = arrivals.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = arrivals.parquet(landing).writeStream.foreachBatch(table.add).option("checkpointLocation", f"{table.root}/progress")
    stream.trigger(availableNow=True).start().awaitTermination()
    return table
