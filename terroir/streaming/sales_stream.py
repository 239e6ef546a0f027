"""Incremental maintenance of the cleaned sales table as raw sale files keep arriving.

Raw files land as ``year=Y/departement=D/*.csv.gz`` (one logical source file
per key, possibly written as several parts, possibly landed again later as a
correction).  A stream over the folder notices new files by their paths; each
micro-batch collects the keys it touched - a short list, at most years x
departments - then reads *all* current files of those keys, cleans them and
puts them in place of the rows that came from those keys.  Consequences:

* a key split across micro-batches is always rebuilt whole;
* a key landed again replaces the rows of its earlier copy, in whichever
  partitions these lie;
* a batch replayed after a crash leads to the same table, and the
  stream's checkpoint records which files were consumed, so a restart
  neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terroir.operators.sales import clean_sales
from terroir.plans.sales_table import from_files, replace_files
from terroir.sources.bronze import sales_csv_scan
from terroir.sources.schemas import SALES_SILVER

_FILES = "path string, modificationTime timestamp, length long, content binary"


def _arrivals(spark: SparkSession, bronze_dvf: str, max_files_per_trigger: int | None) -> DataFrame:
    """Keys of the files that arrive; their content is not read here, so empty files count too."""
    reader = spark.readStream.format("binaryFile").schema(_FILES).options(recursiveFileLookup=True, pathGlobFilter="*.csv.gz")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(bronze_dvf).select(
        F.regexp_extract("path", r"year=([^/]+)", 1).alias("source_year"),
        F.regexp_extract("path", r"departement=([^/]+)", 1).alias("source_departement"),
    )


def rebuild_keys(spark: SparkSession, bronze_dvf: str, silver_path: str, keys: list[tuple[str, str]]) -> int:
    """Clean every current file of the given (year, departement) keys in place of their earlier rows."""
    if not keys:
        return 0
    raw = sales_csv_scan(spark, [f"{bronze_dvf}/year={year}/departement={departement}" for year, departement in keys])
    raw = raw.withColumnsRenamed({"year": "source_year", "departement": "source_departement"})
    replace_files(clean_sales(raw, ("source_year", "source_departement")), silver_path, from_files(keys))
    return len(keys)


def start_sales_stream(spark: SparkSession, bronze_dvf: str, silver_path: str, checkpoint: str,
                       available_now: bool = True, max_files_per_trigger: int | None = None):
    """Start the incremental refresh; with ``available_now`` it consumes what has arrived, then stops."""

    def upsert(batch: DataFrame, batch_id: int) -> None:
        keys = [(r["source_year"], r["source_departement"]) for r in batch.distinct().collect()]
        rebuild_keys(spark, bronze_dvf, silver_path, keys)

    writer = (_arrivals(spark, bronze_dvf, max_files_per_trigger).writeStream
              .foreachBatch(upsert).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_cleaned_sales(spark: SparkSession, silver_path: str) -> DataFrame:
    """The maintained cleaned sales table with its fixed schema (source key columns hidden)."""
    return spark.read.schema(SALES_SILVER).parquet(silver_path).select(*SALES_SILVER.fieldNames())
