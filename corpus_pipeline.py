"""From raw documents to packed training sequences: screen, deduplicate, mask, mix and pack.

Each stage takes what the one before kept, written as Parquet and read again, so a failed run costs one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terroir.llm import mixing, near_dedup, packing, pii, toxicity
from terroir.llm.queries import tokenizer_json
from terroir.llm.tables import read, saved, unused_name


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that a model trained on all labels scores below 0.5."""
    model = toxicity.train(docs, read(spark, sf_dir, "labels"))
    return toxicity.score(docs, model).filter("score < 0.5").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near-copies, repeated rows included.

    Rows get a number of their own in a written table, so they may share a ``doc_id`` or have none.  Texts without words
    all stay.
    """
    row = unused_name(docs, "row")
    rows = saved(docs.withColumn(row, F.monotonically_increasing_id()), "rows")
    gone = near_dedup.near_copies(rows.select(F.col(row).alias("doc_id"), "text")).filter("not kept").select(F.col("doc_id").alias(row))
    gone = F.broadcast(gone) if gone.count() <= near_dedup.BROADCAST_IDS else gone
    return rows.join(gone, row, "left_anti").select(*docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with personal data in their texts replaced by marks such as ``[email]``; ``n_chars`` follows the text."""
    masked = pii.mask(docs)
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents repeated by Poisson counts, so that small sources weigh more."""
    return mixing.mix_sources(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents and their places in training sequences."""
    return packing.pack(docs, tokenizer_json())


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("personal data", mask_personal_data),
    ("source mixture", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
