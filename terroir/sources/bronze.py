"""Scans of raw landed files: sales CSV, cube JSON envelopes, record lists, file manifests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from terroir.sources.schemas import SALES_RAW_COLUMNS


def sales_csv_scan(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Gzip or plain CSV sale files with a header, every column read as text.

    ``path`` may name one department file, a folder or a glob.  ``year`` and
    ``departement`` are taken as text from the ``year=``/``departement=``
    folders of each file's path (never type-inferred, so ``01`` and ``2A``
    survive).  A quote doubles as its own escape, as in the published files.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in SALES_RAW_COLUMNS
                           if c not in ("year", "departement")])
    df = (
        spark.read.options(header=True, encoding="UTF-8", sep=",", quote='"', escape='"',
                           multiLine=False, enforceSchema=False, recursiveFileLookup=True)
        .schema(schema)
        .csv(path)
    )
    file_path = F.col("_metadata.file_path")
    return df.select(
        *schema.fieldNames(),
        F.nullif(F.regexp_extract(file_path, r"year=([^/]+)", 1), F.lit("")).alias("year"),
        F.nullif(F.regexp_extract(file_path, r"departement=([^/]+)", 1), F.lit("")).alias("departement"),
    )


def cube_json_scan(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """One multi-line JSON cube document per file, read with the cube's fixed schema."""
    return spark.read.schema(schema).option("multiLine", True).json(path)


def records_json_scan(spark: SparkSession, path: str, record_schema: T.StructType) -> DataFrame:
    """A ``{"records": [...]}`` document read as one row per record."""
    envelope = T.StructType([T.StructField("records", T.ArrayType(record_schema))])
    return spark.read.schema(envelope).option("multiLine", True).json(path).select(F.inline("records"))


def file_manifest(spark: SparkSession, path: str | list[str], dataset: str, ingested_at) -> DataFrame:
    """Provenance of landed files: location, bytes and SHA-256 per file, from a ``binaryFile`` scan.

    ``year`` and ``departement`` come from the ``year=``/``departement=`` folders
    of the object key.  ``ingested_at`` is supplied by the caller.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.select(
        F.col("path").alias("uri"),
        F.lit(dataset).alias("dataset"),
        F.regexp_extract("path", r"year=(\d{4})", 1).try_cast("int").alias("year"),
        F.nullif(F.regexp_extract("path", r"departement=([^/]+)", 1), F.lit("")).alias("departement"),
        F.col("length").alias("size_bytes"),
        F.sha2(F.col("content"), 256).alias("sha256"),
        F.lit(ingested_at).cast("timestamp").alias("ingested_at"),
        F.lit(None).cast("long").alias("record_count"),
    )


def json_document_profile(spark: SparkSession, path: str, sample: int = 5) -> tuple[DataFrame, DataFrame, str]:
    """Profile raw JSON documents before any cleaning: inferred schema, counts and a small sample.

    Returns a one-row summary (files, files with a non-empty
    ``observations`` list), the first ``sample`` documents and the inferred
    schema as text.  Inference reads the documents once; use it on landed
    raw folders, not on cleaned tables (those have fixed schemas).
    """
    docs = spark.read.option("multiLine", True).json(path).withColumn("_file", F.col("_metadata.file_path"))
    has_obs = "observations" in docs.columns
    summary = docs.agg(
        F.count_distinct("_file").alias("n_files"),
        (F.count_distinct(F.when(F.size("observations") > 0, F.col("_file"))) if has_obs else F.lit(0))
        .cast("long").alias("n_files_with_observations"),
    )
    return summary, docs.drop("_file").limit(sample), docs.drop("_file").schema.simpleString()
