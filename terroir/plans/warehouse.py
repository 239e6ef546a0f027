"""The operational lake maintained by the refresh jobs.

Layout under one root folder::

    bronze/dvf/year=Y/departement=D/*.csv.gz   landed raw sale files
    bronze/_manifest/                           provenance of every landed file
    bronze/_contents/                           row count and checksum of each source file when landed
    silver/<table>/...                          cleaned tables, partition-level overwrite
    staging/<table>/                            exported tables as built by the last run
    releases/<version>/<table>/                 published Gold tables, see :mod:`terroir.plans.release`
    _quality/<dataset>/run=<time>.json          stored quality reports

Gold tables can instead be published to a database through JDBC: the table
is truncated and reloaded so its definition and indexes stay in place.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from terroir.operators import quality
from terroir.plans.release import Releases
from terroir.session import path_exists
from terroir.sources.bronze import file_manifest, sales_csv_scan
from terroir.sources.schemas import LANDED_FILES, QUALITY_REPORTS


CONTENTS = "year string, departement string, n_rows long, checksum decimal(38,0), landed_at timestamp"


def _contents(raw: DataFrame) -> DataFrame:
    """Row count and order-free checksum of every (year, departement) source file."""
    values = [c for c in raw.columns if c not in ("year", "departement")]
    return raw.groupBy(F.col("year").cast("string").alias("year"), "departement").agg(
        F.count("*").alias("n_rows"), F.sum(F.xxhash64(*values).cast("decimal(20,0)")).cast("decimal(38,0)").alias("checksum"))


def _exists(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, path)


@dataclass
class JdbcTarget:
    """A database receiving the published Gold tables."""

    url: str
    properties: dict = field(default_factory=dict)

    def publish(self, df: DataFrame, table: str) -> None:
        (df.write.mode("overwrite").option("truncate", "true")
         .jdbc(self.url, table, properties=self.properties))

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return spark.read.jdbc(self.url, table, properties=self.properties)


class Warehouse:
    def __init__(self, spark: SparkSession, root: str, jdbc: JdbcTarget | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.jdbc = jdbc

    # ---- paths ----
    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def has(self, *parts: str) -> bool:
        return _exists(self.spark, self.path(*parts))

    # ---- bronze ----
    def landed_keys(self, dataset: str) -> DataFrame:
        if not self.has("bronze", "_manifest"):
            return self.spark.createDataFrame([], LANDED_FILES)
        return self.spark.read.schema(LANDED_FILES).parquet(self.path("bronze", "_manifest")).filter(
            F.col("dataset") == dataset)

    def land_sales(self, raw: DataFrame, keys: DataFrame, ingested_at: dt.datetime) -> int:
        """Write the raw sale rows of the given (year, departement) files as gzip CSV, then record them.

        Only the listed file partitions are replaced; the manifest gets one
        row per landed file with its size and SHA-256.  A file landed before
        that has no rows any more is replaced by one with a header only.
        """
        landed = keys.select(F.col("year").cast("string").alias("year"), "departement").distinct().collect()
        # years times departments at most, so the raw rows need no shuffle to meet them
        listed = F.broadcast(self.spark.createDataFrame(landed, "year string, departement string"))
        rows = raw.join(listed, ["year", "departement"], "left_semi")
        target = self.path("bronze", "dvf")
        (rows.hint("rebalance", "year", "departement").write
         .option("partitionOverwriteMode", "dynamic").mode("overwrite")
         .partitionBy("year", "departement")
         .option("header", True).option("compression", "gzip").option("quote", '"').option("escape", '"')
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
         .csv(target))
        if not landed:
            return 0
        contents = _contents(rows).collect()
        filled = {(r["year"], r["departement"]) for r in contents}
        nothing = self.spark.createDataFrame([], rows.drop("year", "departement").schema)
        for year, departement in sorted({(r["year"], r["departement"]) for r in landed} - filled):
            folder = f"{target}/year={year}/departement={departement}"
            if _exists(self.spark, folder):
                nothing.write.mode("overwrite").option("header", True).option("compression", "gzip").csv(folder)
                contents.append((year, departement, 0, None))
        years = sorted({r["year"] for r in landed})
        depts = sorted({r["departement"] for r in landed})
        glob = f"{target}/year={{{','.join(years)}}}/departement={{{','.join(depts)}}}/*.csv.gz"
        try:
            manifest = file_manifest(self.spark, glob, "dvf", ingested_at)
            written = manifest.join(
                self.spark.createDataFrame([(int(r["year"]), r["departement"]) for r in landed],
                                           "year int, departement string"),
                ["year", "departement"], "left_semi")
            written.select(*LANDED_FILES.fieldNames()).write.mode("append").parquet(self.path("bronze", "_manifest"))
        except Exception as exc:
            if "PATH_NOT_FOUND" not in str(exc):
                raise
        # written last: a landing that stops earlier is done again
        now = dt.datetime.now(dt.timezone.utc)
        (self.spark.createDataFrame([(*r, now) for r in contents], CONTENTS).coalesce(1)
         .write.mode("append").parquet(self.path("bronze", "_contents")))
        return len(landed)

    def changed_sales(self, raw: DataFrame) -> DataFrame:
        """The (year, departement) source files that are new, have other rows than when landed, or have none any more."""
        now = _contents(raw).filter("year is not null and departement is not null")
        if not self.has("bronze", "_contents"):
            return now.select("year", "departement")
        landed = self.spark.read.schema(CONTENTS).parquet(self.path("bronze", "_contents"))
        latest = landed.groupBy("year", "departement").agg(F.max_by(F.struct("n_rows", "checksum"), "landed_at").alias("was"))
        same = (F.coalesce("n_rows", F.lit(0)) == F.col("was.n_rows")) & F.col("checksum").eqNullSafe(F.col("was.checksum"))
        return now.join(latest, ["year", "departement"], "full").filter(~F.coalesce(same, F.lit(False))).select("year", "departement")

    def read_landed_sales(self, years: list[int] | None = None, departements: list[str] | None = None) -> DataFrame:
        df = sales_csv_scan(self.spark, self.path("bronze", "dvf"))
        if years is not None:
            df = df.filter(F.col("year").isin([str(y) for y in years]))
        if departements is not None:
            df = df.filter(F.col("departement").isin(departements))
        return df

    # ---- silver ----
    def write_silver(self, df: DataFrame, table: str, partition_by: list[str] | None = None) -> None:
        """Replace only the partitions present in ``df`` (the whole table when unpartitioned)."""
        w = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(self.path("silver", table))

    def read_silver(self, table: str, schema: T.StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path("silver", table)).select(*schema.fieldNames())

    # ---- gold ----
    def stage(self, df: DataFrame, table: str) -> DataFrame:
        df.write.mode("overwrite").parquet(self.path("staging", table))
        return self.spark.read.schema(df.schema).parquet(self.path("staging", table))

    @property
    def releases(self) -> Releases:
        return Releases(self.spark, self.root)

    def read_gold(self, table: str) -> DataFrame:
        if self.jdbc is not None:
            return self.jdbc.read(self.spark, table)
        return self.releases.read(table)

    # ---- quality ----
    def store_report(self, results: DataFrame, dataset: str, checked_at: dt.datetime) -> str:
        stamp = checked_at.strftime("%Y-%m-%dT%H-%M-%S.%f") + "+00-00"
        key = f"_quality/{dataset}/run={stamp}.json"
        quality.report_rows(results, dataset, checked_at, key).coalesce(1).write.mode("overwrite").json(self.path(key))
        return key

    def reports(self) -> DataFrame:
        return self.spark.read.schema(QUALITY_REPORTS).json(self.path("_quality", "*", "*.json"))
