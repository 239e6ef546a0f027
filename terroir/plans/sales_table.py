"""The cleaned sales table: partitioned by sale year and department, kept up to date by source file.

Each row carries the key of the source file it came from as two ordinary columns.  A file holds sales
of several years, and a corrected copy may move a sale to another year or drop it, so replacing a file means
rebuilding every partition that holds its old or its new rows.  These partitions are first built beside the table
and only then put in place; a run that stops in between is completed by the next one.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from terroir.session import delete_own, path_exists
from terroir.sources.schemas import SALES_SILVER

PARTITIONS = ["year", "code_departement"]
FILE_KEY = ["source_year", "source_departement"]
_SCHEMA = T.StructType([*SALES_SILVER.fields, *(T.StructField(c, T.StringType()) for c in FILE_KEY)])
_STEP = "rows string, emptied array<string>"


def _read(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_SCHEMA).parquet(path)


def _write(rows: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write partitions; overwriting replaces those present in ``rows`` and no others."""
    (rows.select(*_SCHEMA.fieldNames()).write.mode(mode).option("partitionOverwriteMode", "dynamic")
     .partitionBy(*PARTITIONS).parquet(path))


def _partition() -> Column:
    """A partition's name; as it reads partition columns only, filters on it prune the scan."""
    return F.concat_ws("/", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in PARTITIONS])


def from_files(keys: list[tuple[str, str]]) -> Column:
    """Whether a row came from one of the (year, departement) source files."""
    return F.concat_ws("/", *FILE_KEY).isin([f"{year}/{departement}" for year, departement in keys])


def _marked(rows: DataFrame, replaced: Column | DataFrame | None) -> DataFrame:
    """``rows`` with a column ``_ours`` that says which of them are replaced."""
    if isinstance(replaced, DataFrame):
        rows = rows.join(replaced.select("id_mutation", F.lit(True).alias("_ours")), "id_mutation", "left")
        return rows.withColumn("_ours", F.coalesce("_ours", F.lit(False)))
    return rows.withColumn("_ours", F.lit(True) if replaced is None else F.coalesce(replaced, F.lit(False)))


def replace_files(cleaned: DataFrame, path: str, replaced: Column | DataFrame | None = None) -> None:
    """Put ``cleaned`` in the place of all rows whose source file meets ``replaced`` (of all rows when None).

    ``cleaned`` has the columns of the table and of the file key.  ``replaced`` may also be a table of distinct
    ``id_mutation``; then the rows of these sales are replaced.  Other rows stay, partitions without old or new rows
    are not touched, and a partition left without rows reads as empty.
    """
    spark = cleaned.sparkSession
    finish_replacement(spark, path)
    new = cleaned.hint("rebalance", *PARTITIONS)
    if not path_exists(spark, path):
        _write(new, path)
        return
    staged = f"{path}_pending/{uuid.uuid4().hex}"
    _write(new, staged)
    folder = F.regexp_replace("_metadata.file_path", "/[^/]*$", "").alias("folder")
    # one row per partition of the table: sale years times departments
    placed = _marked(_read(spark, path).select("*", folder), replaced).filter("_ours")
    held = {r.part: r.folder for r in placed.select(_partition().alias("part"), "folder").distinct().collect()}
    filled = {r.part for r in _read(spark, staged).select(_partition().alias("part")).distinct().collect()}
    kept = _marked(_read(spark, path).filter(_partition().isin(sorted(filled | set(held)))), replaced)
    _write(kept.filter("not _ours"), staged, "append")
    filled = {r.part for r in _read(spark, staged).select(_partition().alias("part")).distinct().collect()}
    _note(spark, path, staged, [unquote(held[part]) for part in sorted(set(held) - filled)])
    finish_replacement(spark, path)
    delete_own(spark, staged)


def _note(spark: SparkSession, path: str, staged: str | None, emptied: list[str]) -> None:
    spark.createDataFrame([(staged, emptied)], _STEP).coalesce(1).write.mode("overwrite").json(f"{path}_pending/step")


def finish_replacement(spark: SparkSession, path: str) -> None:
    """Put partitions in place that an earlier replacement has built; repeating it changes nothing."""
    if not path_exists(spark, f"{path}_pending/step/_SUCCESS"):
        return
    step = spark.read.schema(_STEP).json(f"{path}_pending/step").first()
    if step is None or step.rows is None:
        return
    _write(_read(spark, step.rows), path)
    nothing = spark.createDataFrame([], T.StructType([f for f in _SCHEMA.fields if f.name not in PARTITIONS]))
    for folder in step.emptied:
        nothing.write.mode("overwrite").parquet(folder)
    _note(spark, path, None, [])
