"""Groups of near-copies: SuperMinHash signatures, banding, exact confirmation and connected components."""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terroir.llm import words
from terroir.llm.components import components
from terroir.llm.tables import saved

#: Signature slots (a prime), the slots of a band, and so 25 bands: two sets with a likeness of 0.85 share no band
#: in 7 of a million cases, two with 0.3 share one in 2 of 100.
SLOTS, ROWS = 151, 6
BANDS = SLOTS // ROWS
#: Nodes of a band that are compared pair by pair; above it, blocks of about ``BLOCK`` nodes are compared at once.
FEW, BLOCK = 32, 256
#: Up to this many document ids are sent to every executor (8 bytes each); more are joined by a shuffle.
BROADCAST_IDS = 2_000_000

_SKETCH = "doc_id long, n_shingles long, digest binary, bands array<long>, bits array<long>"
_NO_RANK = np.uint64(2**64 - 1)


def super_minhash(hashes: np.ndarray, ends: np.ndarray, slots: int = SLOTS) -> np.ndarray:
    """SuperMinHash signatures, one row of ``slots`` values per set.

    Every element owns a permutation of the slots: in round ``k`` it offers the value (k, random) to the
    slot at place ``k``, and a slot keeps the least value offered.  As ranks within an element differ, small
    sets get signatures of lower variance than with independent hashes.  A set stops as soon as all its slots
    are filled, since later rounds only offer larger values.  ``slots`` must be a prime below 256.
    """
    sets = len(ends) - 1
    out = np.full(sets * slots, _NO_RANK)
    owner = np.repeat(np.arange(sets), np.diff(ends))
    place = hashes % np.uint64(slots)
    step = (hashes >> np.uint64(20)) % np.uint64(slots - 1) + np.uint64(1)
    for k in range(slots):
        if not len(owner):
            break
        value = words.mix(hashes + np.uint64(k)) >> np.uint64(8) | np.uint64(k << 56)
        np.minimum.at(out, owner * slots + place.astype(np.int64), value)
        open_sets = (out.reshape(sets, slots) == _NO_RANK).any(1)
        left = open_sets[owner]
        owner, hashes, place, step = owner[left], hashes[left], place[left], step[left]
        place = (place + step) % np.uint64(slots)
    return out.reshape(sets, slots)


def shingle_sets(column: pa.Array, size: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    hashes, ends = words.shingles(*words.word_hashes(column), size)
    return [np.unique(hashes[a:b]) for a, b in zip(ends[:-1], ends[1:])]


def _sketches(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    weights = words.mix(np.arange(1, ROWS + 1, dtype=np.uint64)) | np.uint64(1)
    for batch in words.blocks(batches):
        sets = shingle_sets(batch.column(1), size)
        counts = np.array([len(s) for s in sets])
        signature = super_minhash(np.concatenate(sets), np.concatenate([[0], np.cumsum(counts)]))
        mixed = words.mix(signature)
        bands = (mixed[:, : BANDS * ROWS].reshape(-1, BANDS, ROWS) * weights).sum(2, dtype=np.uint64)
        bands = words.mix(bands + np.arange(BANDS, dtype=np.uint64))
        bits = np.packbits(mixed[:, :128] & np.uint64(1), axis=1).view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0).cast(pa.int64()),
                pa.array(counts, pa.int64()),
                pa.array([blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                pa.array([b if n else [] for b, n in zip(bands.view(np.int64), counts)], pa.list_(pa.int64())),
                pa.array(list(bits), pa.list_(pa.int64())),
            ],
            ["doc_id", "n_shingles", "digest", "bands", "bits"],
        )


def _confirmed(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for x, y in zip(batch.column(2), batch.column(3)):
            x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
            both = len(x) + len(y) - len(np.union1d(x, y))
            keep.append(100 * both >= percent * (len(x) + len(y) - both))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _only(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents named in ``ids``; a list of checked size goes to every executor, a longer one is joined by a shuffle."""
    return docs.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, "doc_id", "left_semi")


def _full_sets(docs: DataFrame, ids: DataFrame, size: int) -> DataFrame:
    """``(doc_id, shingles)``: the whole shingle sets of the documents in ``ids``."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.blocks(batches):
            full = pa.array([s.tobytes() for s in shingle_sets(batch.column(1), size)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0).cast(pa.int64()), full], ["doc_id", "shingles"])

    ids = saved(ids.distinct(), "paired")
    return saved(_only(docs, ids).mapInArrow(sets, "doc_id long, shingles binary"), "shingles")


def _confirm(docs: DataFrame, pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are alike enough."""
    full = _full_sets(docs, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")), size)
    joined = pairs.join(full.toDF("a", "x"), "a").join(full.toDF("b", "y"), "b").select("a", "b", "x", "y")
    return joined.mapInArrow(lambda batches: _confirmed(batches, percent), "a long, b long")


def _alike_in_block(block: pa.Table, percent: int) -> pa.Table:
    """Links that join what is alike enough among the sets of one block, at most one fewer than its rows."""
    nodes, component = block["node"].to_numpy(), block["component"].to_numpy().copy()
    sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in block["shingles"]]
    sizes = np.array([len(x) for x in sets])
    _, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    both = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, len(uses), 4096):
        here = (column >= start) & (column < start + 4096)
        part = np.zeros((len(sets), 4096), np.float32)
        part[row[here], column[here] - start] = 1
        both += part @ part.T
    both = both.astype(np.int64)
    alike = 100 * both >= percent * (sizes[:, None] + sizes - both)
    links = []
    for x, y in np.argwhere(np.triu(alike, 1)):
        if component[x] != component[y]:
            links.append((nodes[x], nodes[y]))
            component[component == component[y]] = component[x]
    a, b = zip(*links) if links else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _within_blocks(docs: DataFrame, apart: DataFrame, size: int, percent: int) -> DataFrame:
    """Links inside bands of many nodes: each two blocks of nodes meet in one task, which compares full sets at once."""
    count = F.ceil(F.col("n") / BLOCK)
    own = F.pmod(F.xxhash64("node"), count)
    met = apart.select("band", "node", "component", own.alias("own"), F.explode(F.sequence(F.lit(0), count - 1)).alias("other"))
    full = _full_sets(docs, apart.select(F.col("node").alias("doc_id")), size)
    met = met.join(full.withColumnRenamed("doc_id", "node"), "node")
    return met.groupBy("band", F.least("own", "other"), F.greatest("own", "other")).applyInArrow(
        lambda block: _alike_in_block(block, percent), "a long, b long"
    )


def _unlike_bits(x: str, y: str) -> Column:
    return sum(F.bit_count(F.col(x)[i].bitwiseXOR(F.col(y)[i])) for i in range(2))


def _most_unlike(percent: int) -> int:
    """How many of the 128 signature bits may differ in a pair worth comparing: the mean for sets just alike enough, and six standard deviations."""
    unlike = (1 - percent / 100) / 2
    return math.ceil(128 * unlike + 6 * math.sqrt(128 * unlike * (1 - unlike)))


def _pairs(met: DataFrame, other: str) -> DataFrame:
    return met.select(F.greatest("node", other).alias("a"), F.least("node", other).alias("b")).distinct()


def near_copies(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are linked when their sets of ``shingle_words``-word shingles have at least ``percent``
    hundredths of their union in common; ``component_id`` is the smallest ``doc_id`` reachable over links, and
    that document is the one ``kept``.  A text with fewer words is one shingle; a null, empty or blank text has
    none and is linked with nothing.  ``docs`` needs ``doc_id`` and ``text``; rows that repeat a ``doc_id``
    with the same text count once, and rows without a ``doc_id`` are left out.  Other columns are ignored.

    Texts with equal sets are one node from the start.  Nodes that share a band are first compared with a few
    common members of the band, which joins large groups without meeting all their pairs; nodes that are then
    still apart but share a band are all compared, so no link is lost to the shortcut.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").filter("doc_id is not null")
    sketch = saved(docs.mapInArrow(lambda b: _sketches(b, shingle_words), _SKETCH), "sketches")
    nodes = sketch.filter("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("node"))
    nodes = saved(nodes, "nodes")
    entries = saved(
        sketch.join(nodes.select(F.col("node").alias("doc_id")), "doc_id", "left_semi")
        .dropDuplicates(["doc_id"])
        .select(F.col("doc_id").alias("node"), "bits", F.explode("bands").alias("band")),
        "bands",
    )
    shared = entries.groupBy("band").agg(F.count("*").alias("n")).filter("n > 1").select("band")
    entries = saved(entries.join(shared, "band"), "bands")

    # first each node meets three members of its bands, picked alike by all members: large groups join here
    picks = [F.min(F.struct(F.xxhash64("node", F.lit(salt)).alias("rank"), "node", "bits")) for salt in range(2)]
    centres = entries.groupBy("band").agg(F.array(F.min(F.struct(F.lit(0).cast("long").alias("rank"), "node", "bits")), *picks).alias("c"))
    met = entries.join(centres.select("band", F.explode("c").alias("c")), "band").filter("node <> c.node")
    near = _unlike_bits("bits", "c.bits") <= _most_unlike(percent)
    links = saved(_confirm(docs, saved(_pairs(met.filter(near), "c.node"), "pairs"), shingle_words, percent), "links")

    # then all nodes that share a band and are still apart
    grouped = entries.join(components(links), "node", "left").withColumn("component", F.coalesce("component", "node"))
    split = grouped.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("n"))
    apart = saved(grouped.join(split.filter("low < high").select("band", "n"), "band"), "apart")
    few = apart.filter(F.col("n") <= FEW)
    other = few.select("band", F.struct("node", "component", "bits").alias("c"))
    met = few.join(other, "band").filter("node > c.node and component <> c.component")
    pairs = saved(_pairs(met.filter(near), "c.node"), "pairs")
    found = [links, _confirm(docs, pairs, shingle_words, percent), _within_blocks(docs, apart.filter(F.col("n") > FEW), shingle_words, percent)]
    links = saved(found[0].union(found[1]).union(found[2]), "links")

    of_node = components(links).toDF("node", "component")
    named = nodes.join(of_node, "node", "left").select("digest", F.coalesce("component", "node").alias("component_id"))
    out = sketch.select("doc_id", "n_shingles", "digest").distinct().join(named, "digest", "left")
    component = F.coalesce("component_id", "doc_id")
    return out.select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))
