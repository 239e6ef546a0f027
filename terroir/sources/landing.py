"""Files of a landing folder, read from their content: which copies are readable, and the rows inside them.

A folder is a table of file copies, ``object_key``, ``modified_at`` and ``content``.  :func:`landing_folder` makes
one from real files; a table that keeps every copy that ever arrived has the same columns.
"""

from __future__ import annotations

import csv
import gzip
import io
import sys
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The functions below run in Python workers, which then don't need this package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SALE_FILE = r"^dvf/year=([^/]+)/departement=([^/]+)/[^/]+\.csv\.gz$"
#: Every sale file names this column in its header.
SALE_ID = "id_mutation"
_ROWS = 20_000


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    from pyarrow.fs import FileSystem

    for batch in batches:
        contents = []
        for uri in batch.column(0).to_pylist():
            scheme, _, rest = uri.partition(":")
            system, path = FileSystem.from_uri(f"{scheme.replace('s3a', 's3')}://{rest.removeprefix('//')}")
            with system.open_input_file(path) as file:
                contents.append(file.read())
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(contents, pa.binary())], [*batch.schema.names, "content"])


def landing_folder(spark: SparkSession, path: str) -> DataFrame:
    """All files under a folder, each by its path below that folder.

    Spark's readers pass over empty files and over names that begin with an underscore, as the manifests' names do.  These
    few small files are listed first and opened in the tasks.
    """
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    hidden, entries = [], fs.listFiles(jvm_path, True)
    while entries.hasNext():
        entry = entries.next()
        if entry.getPath().getName().startswith("_") or not entry.getLen():
            hidden.append((entry.getPath().toString(), entry.getModificationTime()))
    notes = spark.createDataFrame(hidden, "path string, millis long").select("path", F.timestamp_millis("millis").alias("modified_at"))
    notes = notes.mapInArrow(_read_files, "path string, modified_at timestamp, content binary")
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).filter("length > 0")
    files = files.select("path", F.col("modificationTime").alias("modified_at"), "content").union(notes)
    root = fs.makeQualified(jvm_path).toString()
    return files.select(F.expr(f"substring(path, {len(root) + 2})").alias("object_key"), "modified_at", "content")


def copy_order(content: str = "content") -> Column:
    """Later copies are greater; of copies of the same time, that with the greater SHA-256."""
    return F.struct("modified_at", F.sha2(F.col(content), 256).alias("sha256"))


def latest_copies(objects: DataFrame) -> DataFrame:
    """One row per key: the copy that is in the folder now."""
    latest = objects.groupBy("object_key").agg(F.max_by(F.struct("modified_at", "content"), copy_order()).alias("c"))
    return latest.select("object_key", "c.*")


def is_manifest(key: str = "object_key") -> Column:
    return F.substring_index(key, "/", -1).startswith("_manifest")


def json_text(content: str = "content") -> Column:
    """A document's text if it is one whole JSON value, else null."""
    text = F.col(content).cast("string")
    return F.when(F.try_parse_json(text).isNotNull(), text)


def _records(content: bytes) -> Iterator[list[str]] | None:
    """All records of a gzip CSV file, the header first; None if the stream is damaged or holds no header."""
    try:
        text = gzip.decompress(content).decode("utf-8-sig", errors="replace")
    except (OSError, EOFError, zlib.error):
        return None
    records = (record for record in csv.reader(io.StringIO(text, newline="")) if record)
    header = next(records, None)
    if header is None or SALE_ID not in header:
        return None
    return (record for part in ([header], records) for record in part)


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = []
        for content in batch.column(batch.num_columns - 1):
            records = _records(content.as_py()) if content.is_valid else None
            counts.append(None if records is None else sum(1 for _ in records) - 1)
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(counts, pa.int64())], [*batch.schema.names[:-1], "record_count"])


def count_sales(files: DataFrame) -> DataFrame:
    """Replace ``content``, the last column, by ``record_count``: records after the header of gzip CSV files, null if unreadable."""
    schema = T.StructType([*files.schema.fields[:-1], T.StructField("record_count", T.LongType())])
    return files.mapInArrow(_count_batches, schema)


def sale_rows(files: DataFrame, columns: list[str]) -> DataFrame:
    """Raw sale rows of readable files: the ``columns`` named, as text, with the columns of ``files`` before ``content``.

    Columns are found by the header's names; an empty field, quoted or not, and a column that a file lacks are null.
    """
    keys = files.schema.fields[:-1]
    schema = T.StructType([*keys, *(T.StructField(c, T.StringType()) for c in columns)])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                records = _records(batch.column(batch.num_columns - 1)[row].as_py())
                if records is None:
                    continue
                header = next(records)
                places = [header.index(c) if c in header else len(header) for c in columns]
                while True:
                    part = [record for _, record in zip(range(_ROWS), records)]
                    if not part:
                        break
                    own = [pa.repeat(batch.column(i)[row], len(part)) for i in range(len(keys))]
                    read = [pa.array([r[p] or None if p < len(r) else None for r in part], pa.string()) for p in places]
                    yield pa.RecordBatch.from_arrays([*own, *read], schema.fieldNames())

    return files.mapInArrow(parse, schema)
