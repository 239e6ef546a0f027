"""Which stored raw files and quality reports are past their keeping time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Days of 24 hours for which objects are kept.
KEPT_DAYS = {"bronze": 730, "quality_reports": 180}
_DAY = 86_400_000_000


def stored_objects(landed: DataFrame, reports: DataFrame) -> DataFrame:
    """``layer, object_key, stored_at, size_bytes``: a raw file is stored at its latest landing."""
    latest = F.max(F.struct("ingested_at", "size_bytes")).alias("o")
    files = landed.groupBy(F.col("uri").alias("object_key")).agg(latest)
    files = files.select(F.lit("bronze").alias("layer"), "object_key", F.col("o.ingested_at").alias("stored_at"), "o.size_bytes")
    runs = reports.groupBy("object_key").agg(F.max("checked_at").alias("stored_at"))
    return files.union(runs.select(F.lit("quality_reports"), "object_key", "stored_at", F.lit(None).cast("long")))


def due_objects(landed: DataFrame, reports: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Objects of which more than the keeping time has passed at ``as_of`` (UTC)."""
    moment = int(as_of.replace(tzinfo=as_of.tzinfo or dt.timezone.utc).timestamp()) * 1_000_000 + as_of.microsecond
    age = F.lit(moment) - F.unix_micros(F.col("stored_at"))
    kept = F.when(F.col("layer") == "bronze", KEPT_DAYS["bronze"]).otherwise(KEPT_DAYS["quality_reports"])
    due = stored_objects(landed, reports).filter(age > kept.cast("long") * _DAY)
    return due.select("layer", "object_key", "stored_at", F.floor(age / _DAY).cast("int").alias("age_days"), "size_bytes")
