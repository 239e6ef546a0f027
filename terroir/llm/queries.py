"""One function per question over the text tables of a source folder; each reads whole tables and whole texts."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terroir.llm import backoff_lm, bpe, filter_audit, near_dedup, packing, pii, token_alignment, toxicity
from terroir.llm.hilbert_search import nearest
from terroir.llm.mixing import mix_sources
from terroir.llm.repeats import remove_repeats
from terroir.llm.tables import read


def personal_data(spark: SparkSession, source: str) -> DataFrame:
    """Personal data in every document: counts of each exact kind, a digest of these spans, and all spans."""
    found = pii.find_personal_data(read(spark, source, "documents"))
    kinds = [pii.count_of("base", kind).alias(f"n_{kind}") for kind in pii.KINDS[:4]]
    digest = F.sha2(pii.spans_text("base").cast("binary"), 256).alias("base_sha256")
    return found.select("doc_id", *kinds, digest, pii.spans_text("spans").alias("spans"))


def source_mixture(spark: SparkSession, source: str) -> DataFrame:
    """All documents repeated to lift small sources, in random order."""
    return mix_sources(read(spark, source, "documents"))


def near_copies(spark: SparkSession, source: str) -> DataFrame:
    """The group of near-copies that each document belongs to, at a likeness of 0.85 of its five-word shingles."""
    return near_dedup.near_copies(read(spark, source, "documents"), shingle_words=5, percent=85)


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from training, by a checksum of its id: a fifth of them are."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Toxicity of every document, by a model that has not seen the labels of the held-out fifth."""
    docs = read(spark, source, "documents")
    model = toxicity.train(docs, read(spark, source, "labels").filter(~held_out()))
    scored = toxicity.score(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, source: str, tokenizer: str | None = None) -> DataFrame:
    """All documents packed into training sequences; ``tokenizer`` is a file, by default in ``TOKENIZER_DIR``."""
    return packing.pack(read(spark, source, "documents"), tokenizer_json(tokenizer))


def tokenizer_json(path: str | None = None, name: str = "word_bpe_49k.json") -> str:
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def nearest_vectors(spark: SparkSession, source: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth one."""
    return nearest(read(spark, source, "embeddings"), F.col("vec_id") % 50 == 0)


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that occur again, with a digest of the rest."""
    cut = remove_repeats(read(spark, source, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def language_model_scores(spark: SparkSession, source: str) -> DataFrame:
    """How ordinary the text of every document is, by the word pairs of all others."""
    return backoff_lm.score(read(spark, source, "documents"))


def filter_interactions(spark: SparkSession, source: str) -> DataFrame:
    """What five document filters remove from each source under each of their 120 orders."""
    return filter_audit.audit(read(spark, source, "documents"), read(spark, source, "labels"))


def encoded_texts(spark: SparkSession, source: str, tokenizer: str | None = None) -> DataFrame:
    """Digests of the token ids of every document and of the text decoded from them."""
    content = tokenizer_json(tokenizer)
    coded = bpe.decode(bpe.encode(read(spark, source, "documents"), content), content)
    ids = F.concat_ws(" ", F.col("ids").cast("array<string>"))
    digests = [F.sha2(c.cast("binary"), 256).alias(name) for c, name in ((ids, "ids_sha256"), (F.col("decoded"), "decoded_sha256"))]
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), *digests)


def aligned_tokens(spark: SparkSession, source: str, tokenizer: str | None = None, model: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a sentencepiece tokenizer lie over each other in every document."""
    with open(model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        pieces = file.read()
    found = token_alignment.align(read(spark, source, "documents"), tokenizer_json(tokenizer, "byte_bpe_50k.json"), pieces, digest=True)
    counts = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    return found.select("doc_id", *counts, F.col("groups").alias("groups_sha256"))
