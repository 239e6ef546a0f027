"""Materialised Silver and Gold tables of one source folder.

A ``Workspace`` builds each cleaned or aggregated table at most once per
application, writes it as Parquet under a shared folder and hands out a
fresh scan of the written files (two applications never write the same
folder).  Writing cuts the lineage (a lost executor recomputes from the written
table, not from the raw inputs) and lets every query reuse the same tables,
as a data team would with its Silver and Gold layers.

The shared folder is the cluster's ``spark.checkpoint.dir``.  Only when the
session names none (a local test session) is a private folder created.
"""

from __future__ import annotations

import hashlib
import os
import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from terroir.plans.release import Releases
from terroir.session import path_exists, shared_root
from terroir.sources.tables import SourceTables


def _code_tag() -> str:
    """Digest of the library source, so tables built by other code versions are never reused."""
    h = hashlib.sha1()
    pkg = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    for folder, _, files in sorted(os.walk(pkg)):
        for f in sorted(files):
            if f.endswith(".py") or f.endswith(".sql"):
                with open(os.path.join(folder, f), "rb") as fh:
                    h.update(f.encode())
                    h.update(fh.read())
    return h.hexdigest()[:12]


CODE_TAG = _code_tag()


def _marker_exists(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, f"{path}/_SUCCESS")


class Workspace:
    """Silver and Gold tables derived from the source tables in ``source_dir``."""

    _lock = threading.Lock()
    _instances: dict[tuple[str, str, str], "Workspace"] = {}

    def __init__(self, spark: SparkSession, source_dir: str, root: str | None = None, version: int | None = None):
        self.spark = spark
        self.source_dir = source_dir.rstrip("/")
        self.sources = SourceTables(spark, self.source_dir)
        self.released = {} if version is None else Releases(spark, self.source_dir).tables()
        digest = hashlib.sha1(f"{os.path.abspath(self.source_dir)}|{CODE_TAG}|{version}".encode()).hexdigest()[:16]
        app = spark.sparkContext.applicationId
        self.base = f"{(root or shared_root(spark))}/terroir/{app}/{digest}"
        self._tables: dict[str, DataFrame] = {}
        self._built: set[str] = set()
        self._locks: dict[str, threading.Lock] = {}

    @classmethod
    def of(cls, spark: SparkSession, source_dir: str, root: str | None = None) -> "Workspace":
        """One workspace per application and source folder, so tables are shared across queries.

        The source folder may be a warehouse with released tables; then these are served, always in their current version.
        """
        version = Releases(spark, source_dir).version()
        key = (spark.sparkContext.applicationId, source_dir.rstrip("/"), f"{root or ''}#{version}")
        with cls._lock:
            ws = cls._instances.get(key)
            if ws is None:
                ws = cls._instances[key] = cls(spark, source_dir, root, version)
            return ws

    def built(self, layer: str, name: str) -> bool:
        """Whether this workspace wrote the table itself (rather than finding it already written)."""
        return f"{layer}/{name}" in self._built

    def path(self, layer: str, name: str) -> str:
        return f"{self.base}/{layer}/{name}"

    def materialize(self, layer: str, name: str, build: Callable[[], DataFrame],
                    partition_by: list[str] | None = None) -> DataFrame:
        """Write ``build()`` once under ``layer/name`` and return a scan of the written table."""
        key = f"{layer}/{name}"
        with self._lock:
            lock = self._locks.setdefault(key, threading.Lock())
        with lock:
            if key in self._tables:
                return self._tables[key]
            if layer == "gold" and name in self.released:
                self._tables[key] = Releases(self.spark, self.source_dir).read_entry(self.released[name])
                return self._tables[key]
            path = self.path(layer, name)
            exists = _marker_exists(self.spark, path)
            df = build()
            if not exists:
                writer = df.write.mode("overwrite").format("parquet")
                if partition_by:
                    writer = writer.partitionBy(*partition_by)
                writer.save(path)
                self._built.add(key)
            out = self.spark.read.schema(df.schema).parquet(path).select(*df.columns)
            self._tables[key] = out
            return out
