"""Nearest neighbours by cosine: candidates from shifted Hilbert curves, completed by blocks that could hold better ones."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terroir.llm.tables import saved

#: Orderings, the projected dimensions and bits of each of their curves, and the neighbours looked at on each side.
CURVES, DIMENSIONS, BITS, WINDOW = 4, 8, 7, 64
#: Vectors of a block, on average.
BLOCK = 4096


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places along the Hilbert curve of grid cells, one row of coordinates below ``2**bits`` each (Skilling's transform)."""
    x = cells.T.astype(np.int64).copy()
    for level in range(bits - 1, 0, -1):
        top, low = 1 << level, (1 << level) - 1
        for i in range(len(x)):
            swap = np.where(x[i] & top, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(x[i] & top, low, swap)
            x[i] ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] >> level & 1, (1 << level) - 1, 0)
    x ^= flip
    keys = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for row in x:
            keys = keys << 1 | (row >> level & 1)
    return keys


def _dots(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Products of paired rows, summed in a fixed order: equal rows give equal values, whatever else is in the arrays."""
    return np.add.accumulate(a * b, axis=1)[:, -1]


def _keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per usable vector and curve, with the vector in double precision and its place on the curve."""
    for batch in batches:
        by_width: dict[int, list[int]] = {}
        rows = [np.asarray(v, float) if v is not None and None not in v else np.zeros(0) for v in batch.column(1).to_pylist()]
        for i, row in enumerate(rows):
            if len(row) and np.isfinite(row).all() and row.any():
                by_width.setdefault(len(row), []).append(i)
        for width, own in by_width.items():
            vectors = np.stack([rows[i] for i in own])
            unit = vectors / np.abs(vectors).max(1, keepdims=True)
            unit /= np.sqrt(_dots(unit, unit))[:, None]
            for curve in range(CURVES):
                dice = np.random.default_rng([curve, width])
                projected = unit @ dice.normal(size=(width, DIMENSIONS)) + dice.uniform(0, 1, DIMENSIONS)
                cells = np.clip((projected + 4) / 9 * (1 << BITS), 0, (1 << BITS) - 1)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(own), curve), pa.int32()),
                        pa.array(hilbert_keys(cells.astype(np.int64), BITS)),
                        batch.column(0).take(pa.array(own)).cast(pa.int64()),
                        batch.column(2).take(pa.array(own)),
                        pa.array(np.full(len(own), width), pa.int32()),
                        pa.array([v.tobytes() for v in unit], pa.binary()),
                    ],
                    ["curve", "key", "vec_id", "query", "width", "vector"],
                )


def _matrix(column: pa.Array) -> np.ndarray:
    return np.stack([np.frombuffer(v.as_buffer()) for v in column])


def _best(queries: np.ndarray, asked: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """Per query, with its vector in ``asked``, the ``k`` best other ids and their scores; ties go to the smaller id."""
    rough = np.where(queries[:, None] == ids, -np.inf, asked @ vectors.T)
    least = np.partition(rough, -min(k, len(ids)), axis=1)[:, -min(k, len(ids))]
    # the last digits of a matrix product depend on its shape, so all that may reach the k best are scored again
    slack = 4 * vectors.shape[1] * np.finfo(float).eps
    row, col = np.nonzero((rough >= least[:, None] - slack) & (rough > -np.inf))
    scores = np.concatenate([_dots(asked[row[i : i + 10_000]], vectors[col[i : i + 10_000]]) for i in range(0, max(1, len(row)), 10_000)])
    order = np.lexsort((ids[col], -scores, row))
    row, col, scores = row[order], col[order], scores[order]
    best = np.arange(len(row)) - np.searchsorted(row, row) < k
    return queries[row[best]], ids[col[best]], scores[best]


_FOUND = "query_id long, vec_id long, score double"


def _near_on_curve(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """The ``k`` best among each query's neighbours on a curve, from rows in curve order."""
    last: pa.Table | None = None
    for batch in batches:
        # a batch also sees the end of the one before it
        table = pa.concat_tables([last, pa.Table.from_batches([batch])]) if last is not None else pa.Table.from_batches([batch])
        last = table.slice(max(0, len(table) - 2 * WINDOW))
        curve, width, query = table["curve"].to_numpy(), table["width"].to_numpy(), np.flatnonzero(table["query"].to_numpy(zero_copy_only=False))
        found = []
        ids = table["vec_id"].to_numpy()
        for q in query:
            low, high = max(0, q - WINDOW), q + WINDOW + 1
            own = np.flatnonzero((curve[low:high] == curve[q]) & (width[low:high] == width[q])) + low
            vectors = _matrix(table["vector"].take(pa.array(own)))
            asked = np.frombuffer(table["vector"][int(q)].as_buffer())[None]
            found.append(_best(ids[q : q + 1], asked, ids[own], vectors, k))
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["query_id", "vec_id", "score"])


def _needed(block: pa.Table, k: int) -> pa.Table:
    """Each distinct vector of a block with its ``k + 1`` smallest ids: a query can need no more of them, itself left out."""
    vector = block["vector"].combine_chunks().dictionary_encode().indices.to_numpy()
    ids = block["vec_id"].to_numpy()
    order = np.lexsort((ids, vector))
    vector, ids = vector[order], ids[order]
    once = np.append(True, (vector[1:] != vector[:-1]) | (ids[1:] != ids[:-1]))
    order, vector = order[once], vector[once]
    return block.take(pa.array(order[np.arange(len(order)) - np.searchsorted(vector, vector) <= k]))


def _summary(block: pa.Table) -> pa.Table:
    """One row for a block: its vectors as one value, their mean direction and the widest angle to it."""
    vectors = _matrix(block["vector"])
    centre = vectors.sum(0)
    centre = centre / (np.linalg.norm(centre) or 1)
    angle = np.arccos(np.clip(vectors @ centre, -1, 1)).max()
    least = block["least"].to_numpy().min() if "least" in block.column_names else 0.0
    return pa.table(
        {
            "width": block["width"][:1], "block": block["block"][:1], "ids": pa.array([block["vec_id"].to_numpy().tobytes()], pa.binary()),
            "vectors": pa.array([vectors.tobytes()], pa.binary()), "centre": pa.array([centre.tolist()]), "angle": pa.array([angle]), "least": pa.array([float(least)]),
        }
    )


def _near_in_blocks(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            width, *parts = (batch.column(i)[row] for i in range(5))
            queries, ids = (np.frombuffer(p.as_buffer(), np.int64) for p in parts[::2])
            asked, vectors = (np.frombuffer(p.as_buffer()).reshape(-1, width.as_py()) for p in parts[1::2])
            for start in range(0, len(queries), 512):
                own = slice(start, start + 512)
                found = _best(queries[own], asked[own], ids, vectors, k)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], ["query_id", "vec_id", "score"])


def _top(found: DataFrame, k: int) -> DataFrame:
    """``query_id`` and its ``k`` best different neighbours, as an array of (-score, vec_id) in order."""
    pairs = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    best = F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("away"), "vec_id")))
    return pairs.groupBy("query_id").agg(F.slice(best, 1, k).alias("best"))


def nearest(vectors: DataFrame, is_query, k: int = 5) -> DataFrame:
    """The ``k`` rows with the largest cosine for each row that meets ``is_query``: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Each of ``CURVES`` Hilbert curves runs through its own shifted projection of all vectors; rows are partitioned by
    their place on it, and a query is compared with its neighbours there.  That gives every query a score to beat.
    Blocks of neighbours on the first curve are then read by those query blocks for which their mean direction and
    spread do not rule out a better row, so the result is exact; evenly spread vectors rule out little, close groups
    most.  A query meets itself never, ties go to the smaller ``vec_id``, and fewer candidates give fewer rows.

    ``vectors`` needs ``vec_id`` and ``embedding``.  Null, empty and zero vectors and those with null or non-finite
    components take no part; vectors are compared with those of their own length; repeated rows count once.
    """
    rows = vectors.filter("vec_id is not null").select("vec_id", "embedding", F.coalesce(is_query, F.lit(False)).alias("query"))
    keyed = saved(rows.mapInArrow(_keyed, "curve int, key long, vec_id long, query boolean, width int, vector binary"), "curves")
    ordered = keyed.repartitionByRange("curve", "width", "key").sortWithinPartitions("curve", "width", "key", "vec_id")
    found = saved(ordered.mapInArrow(lambda b: _near_on_curve(b, k), _FOUND), "near")

    first = keyed.filter("curve = 0")
    count = first.count()
    if not count:
        return found.select("query_id", F.lit(1).alias("rank"), "vec_id", "score")
    cuts = first.agg(F.percentile_approx("key", [i * BLOCK / count for i in range(1, -(-count // BLOCK))] or [0.5], 10_000)).first()[0]
    place = F.size(F.filter(F.array(*[F.lit(c) for c in sorted(set(cuts))]), lambda c: c < F.col("key")))
    first = first.withColumn("range", place)
    # a range that equal keys make too large is dealt over several blocks
    parts = first.groupBy("range").agg(F.ceil(F.count("*") / BLOCK).alias("parts"))
    first = first.join(F.broadcast(parts), "range")
    first = first.withColumn("block", F.xxhash64("range", F.pmod(F.xxhash64("vec_id"), "parts")))
    shape = "width int, block long, ids binary, vectors binary, centre array<double>, angle double, least double"
    blocks = saved(first.groupBy("width", "block").applyInArrow(lambda b: _summary(_needed(b, k)), shape), "blocks")
    beat = _top(found, k).select("query_id", F.when(F.size("best") == k, -F.element_at("best", -1)["away"]).otherwise(-1.0).alias("least"))
    asked = first.filter("query").join(beat.withColumnRenamed("query_id", "vec_id"), "vec_id", "left").fillna(-1.0, ["least"])
    asked = saved(asked.groupBy("width", "block").applyInArrow(_summary, shape), "asked")

    centre = F.aggregate(F.zip_with("centre", "to_centre", lambda a, b: a * b), F.lit(0.0), lambda a, b: a + b)
    between = F.acos(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), centre))) - F.col("angle") - F.col("to_angle")
    summary = blocks.select("width", F.col("block").alias("to_block"), F.col("centre").alias("to_centre"), F.col("angle").alias("to_angle"))
    open_pairs = asked.select("width", "block", "centre", "angle", "least").join(summary, "width")
    open_pairs = open_pairs.filter(F.cos(F.greatest(F.lit(0.0), between)) >= F.col("least") - 1e-9).select("width", "block", "to_block")
    whole = open_pairs.join(asked.select("width", "block", F.col("ids").alias("query_ids"), F.col("vectors").alias("query_vectors")), ["width", "block"])
    whole = whole.join(blocks.select("width", F.col("block").alias("to_block"), "ids", "vectors"), ["width", "to_block"])
    more = whole.select("width", "query_ids", "query_vectors", "ids", "vectors").mapInArrow(lambda b: _near_in_blocks(b, k), _FOUND)

    best = _top(found.union(more), k).select("query_id", F.posexplode("best").alias("place", "b"))
    return best.select("query_id", (F.col("place") + 1).cast("int").alias("rank"), "b.vec_id", (-F.col("b.away")).alias("score"))
