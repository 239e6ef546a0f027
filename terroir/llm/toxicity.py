"""Toxicity scores from FTRL-proximal logistic regression over hashed word n-grams and skip-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terroir.llm import words

#: Feature buckets: a model has at most this many weights (4 MB), so it can be sent to every executor.
BUCKETS = 1 << 20
#: Lengths in bytes of the word beginnings that are features.
STEMS = range(4, 9)


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the words, word pairs and pairs with one word between, and the text that each belongs to.

    Words are runs of letters and digits in lower case, so marks around a word do not hide it.  The first
    4 to 8 bytes of a longer word count as a word too: inflected forms then share what their stem has taught.
    """
    data, ends = words.utf8(column)
    hashes, starts, _ = words.located_words(data, ends, words.MARKS)
    owner = np.searchsorted(ends, starts, "right") - 1
    found, texts = [hashes], [owner]
    for gap in (1, 2):
        same = owner[gap:] == owner[:-gap]
        pair = words.mix(hashes[:-gap] + np.uint64(gap)) + hashes[gap:]
        found.append(words.mix(pair[same]))
        texts.append(owner[gap:][same])
    for stem, of in words.stems(data, starts, STEMS):
        found.append(stem)
        texts.append(owner[of])
    return (np.concatenate(found) % np.uint64(BUCKETS)).astype(np.int32), np.concatenate(texts)


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in words.blocks(batches):
        found, owner = features(batch.column(0))
        order = np.argsort(owner, kind="stable")
        parts = np.split(found[order], np.searchsorted(owner[order], np.arange(1, batch.num_rows)))
        lists = pa.array([np.unique(p) for p in parts], pa.list_(pa.int32()))
        yield pa.RecordBatch.from_arrays([lists, *batch.columns[1:]], ["features", "label", "place"])


def ftrl(
    rows: list[tuple[np.ndarray, int]], epochs: int = 5, alpha: float = 1.0, beta: float = 1.0, l1: float = 4.0, l2: float = 1.0
) -> tuple[np.ndarray, float]:
    """Weights and bias after ``epochs`` passes of FTRL-proximal over (distinct feature buckets, label) rows.

    Each coordinate has its own learning rate, which falls with its gradients so far, and stays exactly 0
    until its evidence exceeds ``l1``.
    """
    z, n = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)

    def weights(i: np.ndarray) -> np.ndarray:
        w = -(z[i] - np.sign(z[i]) * l1) / ((beta + np.sqrt(n[i])) / alpha + l2)
        return np.where((np.abs(z[i]) > l1), w, 0.0)

    def bias() -> float:
        return -z[-1] / ((beta + np.sqrt(n[-1])) / alpha)

    for _ in range(epochs):
        for i, label in rows:
            w, b = weights(i), bias()
            error = 1 / (1 + np.exp(-np.clip(w.sum() + b, -35, 35))) - label
            for at, now in ((i, w), (BUCKETS, b)):
                rate = (np.sqrt(n[at] + error * error) - np.sqrt(n[at])) / alpha
                z[at] += error - rate * now
                n[at] += error * error
    return weights(np.arange(BUCKETS)), bias()


def _train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = []
    for batch in batches:
        for found, label, place in zip(batch.column(0), batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            rows.append((place, found.values.to_numpy(), label))
    rows.sort(key=lambda row: (row[0], row[2]))
    weights, bias = ftrl([row[1:] for row in rows])
    used = np.flatnonzero(weights)
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.append(used, BUCKETS), pa.int32()), pa.array(np.append(weights[used], bias))], ["bucket", "weight"]
    )


def train(docs: DataFrame, labels: DataFrame, train_rows: int = 12_000) -> np.ndarray:
    """Model weights learned from ``labels(doc_id, toxic)`` and the whole texts of those documents; the last is the bias.

    At most ``train_rows`` labelled documents are used, chosen by a hash of their id; labels that are null
    count as not given.  The feature lists of that many documents fit in one task.  Without any usable label
    all weights are 0, and every text scores 0.5.
    """
    chosen = labels.filter("toxic is not null and doc_id is not null")
    chosen = chosen.select("doc_id", F.col("toxic").cast("long").alias("label"), F.xxhash64("doc_id").alias("place"))
    chosen = chosen.orderBy("place", "doc_id", "label").limit(train_rows)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label", "place")
    rows = rows.mapInArrow(_feature_rows, "features array<int>, label long, place long").repartition(1)
    model = np.zeros(BUCKETS + 1)
    for row in rows.mapInArrow(_train, "bucket int, weight double").collect():
        model[row.bucket] = row.weight
    return model


def score(docs: DataFrame, model: np.ndarray) -> DataFrame:
    """``docs`` with ``score``, the probability that the whole text is toxic.

    A null or empty text has no features, so its score is that of the bias alone.  Only ``text`` is read; every
    other column is kept as it is, and an existing ``score`` column is replaced.
    """
    used = np.flatnonzero(model[:-1])
    shared = docs.sparkSession.sparkContext.broadcast((used, model[used], model[-1]))

    def scored(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        buckets, weights, bias = shared.value
        dense = np.zeros(BUCKETS)
        dense[buckets] = weights
        for column in texts:
            sums = [np.full(0, bias)]
            for block in words.blocks(iter([pa.RecordBatch.from_arrays([column], ["text"])])):
                found, owner = features(block.column(0))
                used = np.flatnonzero(dense[found])
                once = np.unique(owner[used] * BUCKETS + found[used])
                sums.append(bias + np.bincount(once // BUCKETS, dense[once % BUCKETS], block.num_rows))
            yield pa.array(1 / (1 + np.exp(-np.clip(np.concatenate(sums), -35, 35))))

    return docs.withColumn("score", F.arrow_udf(scored, "double")("text"))
