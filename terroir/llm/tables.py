"""Reading the text tables and keeping intermediate tables in the shared folder."""

from __future__ import annotations

import atexit
import uuid

from pyspark.sql import DataFrame, SparkSession

from terroir.session import shared_root

_written: list[tuple[SparkSession, str]] = []


def read(spark: SparkSession, source: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{source}/{table}.parquet")


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``df`` has it."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the cluster's shared folder and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor costs no earlier work.  The files go when the application ends.
    """
    spark = df.sparkSession
    path = f"{shared_root(spark)}/{name}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    if not _written:
        atexit.register(_remove)
    _written.append((spark, path))
    return spark.read.schema(df.schema).parquet(path)


def _remove() -> None:
    """Delete what :func:`saved` wrote in this run; a session that has ended leaves its files to the cluster."""
    for spark, path in _written:
        sc = spark.sparkContext
        if sc._jsc is None:
            continue
        jvm_path = sc._jvm.org.apache.hadoop.fs.Path(path)
        jvm_path.getFileSystem(sc._jsc.hadoopConfiguration()).delete(jvm_path, True)
