"""Landing bookkeeping: which source files are still to fetch, and the provenance manifest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terroir.sources.landing import count_sales, is_manifest, json_text, latest_copies

DEFAULT_YEARS = [2021, 2022, 2023, 2024, 2025]


def bronze_key(dataset: str, filename: str, **partitions) -> str:
    """Object key of a landed file: ``dataset/k=v/.../filename`` (e.g. ``dvf/year=2023/departement=2A/2A.csv.gz``)."""
    parts = [dataset] + [f"{k}={v}" for k, v in partitions.items()] + [filename]
    return "/".join(parts)


def pending_partitions(landed: DataFrame, registry: DataFrame, dataset: str = "dvf",
                       years: list[int] | None = None, overwrite: bool = False) -> DataFrame:
    """Requested (dataset, year, department) keys still to land, with requested/landed/skipped totals.

    Requested keys are every year crossed with every registry department,
    built by exploding the (short) year list on each department - no join.
    """
    years = years or DEFAULT_YEARS
    requested = registry.select("code_departement").distinct().filter(F.col("code_departement").isNotNull()).select(
        F.lit(dataset).alias("dataset"), F.explode(F.array(*[F.lit(int(y)) for y in years])).alias("year"),
        F.col("code_departement").alias("departement"),
    )
    done = landed.filter(F.col("dataset") == dataset).select("year", "departement").distinct().withColumn("_landed", F.lit(True))
    keys = requested.join(done, ["year", "departement"], "left").withColumn("_landed", F.coalesce("_landed", F.lit(False)))
    n_requested = keys.select(F.count(F.lit(1))).scalar()
    n_landed = keys.select(F.count_if("_landed")).scalar()
    todo = keys if overwrite else keys.filter(~F.col("_landed"))
    return todo.select(
        "dataset", F.col("year").cast("int").alias("year"), "departement",
        n_requested.cast("long").alias("n_requested"), n_landed.cast("long").alias("n_landed"),
        (F.lit(0) if overwrite else n_landed).cast("long").alias("n_skipped"),
    )


def landed_manifest(landed: DataFrame) -> DataFrame:
    """Current provenance record per landed file location, with how many times it was landed.

    Exact repeats count once; a file landed again (another digest) is
    described by its latest landing.
    """
    dedup = landed.dropDuplicates()
    cols = ["ingested_at", "dataset", "year", "departement", "size_bytes", "sha256", "record_count"]
    per_uri = dedup.groupBy("uri").agg(
        F.max(F.struct(*cols)).alias("r"), F.count(F.lit(1)).alias("n_landings"),
        F.min("ingested_at").alias("first_ingested_at"),
    )
    return per_uri.select(
        "r.dataset", "r.year", "r.departement", "uri", "r.size_bytes", "r.sha256", "r.ingested_at",
        "r.record_count", "n_landings", "first_ingested_at",
    )


def landed_file_status(objects: DataFrame) -> DataFrame:
    """Every file of a landing folder against the manifest that names it: ``ok``, ``changed``, ``unlisted`` or ``missing``.

    ``objects`` are file copies (see :mod:`terroir.sources.landing`); the latest copy of a key counts.  Records are counted
    in the file itself: those after the header of a sale file, the observations or records of a JSON document.
    """
    manifest = "bronze_uri string, bytes long, sha256 string"
    lists = "observations array<string>, records array<string>"
    current = latest_copies(objects).withColumn("digest", F.sha2("content", 256))
    notes = current.filter(is_manifest()).select("modified_at", "digest", F.from_json(json_text(), manifest).alias("m"))
    notes = notes.select("*", F.regexp_extract("m.bronze_uri", "^s3://[^/]+/(.+)$", 1).alias("object_key")).filter("object_key <> ''")
    stored = notes.groupBy("object_key").agg(F.max_by("m", F.struct("modified_at", "digest")).alias("m"))
    stored = stored.select("object_key", F.col("m.bytes").alias("stored_bytes"), F.lower("m.sha256").alias("stored_sha256"), F.lit(True).alias("named"))

    files = current.filter(~is_manifest()).select("object_key", F.octet_length("content").cast("long").alias("size_bytes"), F.col("digest").alias("sha256"), "content")
    counted = count_sales(files.filter(F.col("object_key").endswith(".csv.gz")))
    others = files.filter(~F.col("object_key").endswith(".csv.gz"))
    document = F.from_json(F.when(F.col("object_key").endswith(".json"), json_text()), lists)
    length = F.coalesce(F.array_size(document["observations"]), F.array_size(document["records"]))
    counted = counted.union(others.select("object_key", "size_bytes", "sha256", length.cast("long").alias("record_count")))

    both = counted.withColumn("present", F.lit(True)).join(stored, "object_key", "full")
    same = F.col("size_bytes").eqNullSafe(F.col("stored_bytes")) & F.col("sha256").eqNullSafe(F.col("stored_sha256"))
    status = F.when(F.col("present").isNull(), "missing").when(F.col("named").isNull(), "unlisted").when(~same, "changed").otherwise("ok")
    part = lambda name: F.nullif(F.regexp_extract("object_key", f"(?:^|/){name}=([^/]+)/", 1), F.lit(""))
    return both.select(
        "object_key", F.substring_index("object_key", "/", 1).alias("dataset"), part("year").try_cast("int").alias("year"),
        part("departement").alias("departement"), "size_bytes", "sha256", "record_count", "stored_bytes", "stored_sha256", status.alias("status"))
