"""Packing tokenized documents into fixed-length training sequences."""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terroir.llm import words
from terroir.llm.bpe import encoder
from terroir.llm.tables import saved

SEQUENCE, END_ID = 2048, 1
#: Pieces that are packed together, on average.
GROUP = 4096


def _pieces(batches: Iterator[pa.RecordBatch], tokenizer_json: str) -> Iterator[pa.RecordBatch]:
    tokens = encoder(tokenizer_json)
    first = TaskContext.get().partitionId() << 40
    for batch in words.blocks(batches):
        ids, ends = tokens.encode(batch.column(1))
        rows = []
        for row, (a, b) in enumerate(zip(ends[:-1].tolist(), ends[1:].tolist())):
            own = np.append(ids[a:b], np.uint32(END_ID)).astype("<u4")
            for start in range(0, len(own), SEQUENCE):
                part = own[start : start + SEQUENCE]
                rows.append((row, first + row, start, len(part), crc32(part.tobytes()), len(own)))
        first += batch.num_rows
        row, *columns = zip(*rows)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(row)), *(pa.array(c, pa.int64()) for c in columns)],
            ["doc_id", "row", "start", "length", "ids_crc32", "doc_tokens"],
        )


def first_fit_decreasing(lengths: np.ndarray, capacity: int, owners: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of every piece: longest pieces first, each into the first bin with room for it.

    Pieces with the same number in ``owners`` never share a bin.  A tournament tree holds the room of all bins, the
    larger of each two at their parent, so the first bin with enough room is found by one walk from the root, and the
    next one after a bin by a walk up from there and down again.
    """
    leaves = 1 << max(0, len(lengths) - 1).bit_length()
    room = [capacity] * (2 * leaves)
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    last: dict[int, int] = {}
    for piece in np.argsort(-lengths, kind="stable").tolist():
        length, node = int(lengths[piece]), 1
        owner = None if owners is None else int(owners[piece])
        if owner in last:  # bins up to that of the last copy hold one or had no room
            node = last[owner]
            while node % 2 or room[node + 1] < length:
                node //= 2
            node += 1
        while node < leaves:
            node *= 2
            if room[node] < length:
                node += 1
        if owner is not None:
            last[owner] = node
        bins[piece], offsets[piece] = node - leaves, capacity - room[node]
        room[node] -= length
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return bins, offsets


def _packed(group: pa.Table) -> pa.Table:
    group = group.sort_by([("place", "ascending"), ("row", "ascending"), ("start", "ascending")])
    owners = np.unique(group["owner"].to_numpy(), return_inverse=True)[1]
    bins, offsets = first_fit_decreasing(group["length"].to_numpy(), SEQUENCE, owners)
    ids = (group["pack"].to_numpy() << 32) + bins
    group = group.select(["doc_id", "start", "length", "ids_crc32", "doc_tokens"])
    return group.append_column("sequence_id", pa.array(ids)).append_column("offset", pa.array(offsets))


def pack(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """One row per piece of a document: which ids it holds, and where they lie in which sequence.

    A document is the ids of its whole text and then ``END_ID``; a null or empty text is that one id.  Texts of
    more than ``SEQUENCE`` ids are cut into full sequences and a rest.  The pieces are dealt at random into groups
    of about ``GROUP``, and each group is packed on its own.  Repeated rows are packed once per row, and copies of a
    document lie in different sequences; other columns than ``doc_id`` and ``text`` are ignored.  ``tokenizer_json`` is the content of a tokenizer file whose
    tokens never span white space.

    Columns: ``doc_id``, ``start`` (ids of the document before the piece), ``length``, ``ids_crc32`` (of the ids as
    little-endian 32-bit numbers), ``doc_tokens``, ``sequence_id``, ``offset`` (place in the sequence).
    """
    pieces = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        lambda batches: _pieces(batches, tokenizer_json), "doc_id long, row long, start long, length long, ids_crc32 long, doc_tokens long"
    )
    pieces = saved(pieces, "pieces")
    groups = -(-pieces.count() // GROUP) or 1
    place, owner = F.xxhash64("row", "start"), F.coalesce("doc_id", F.xxhash64("row"))
    dealt = pieces.withColumn("place", place).withColumn("pack", F.pmod("place", F.lit(groups))).withColumn("owner", owner)
    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    return dealt.groupBy("pack").applyInArrow(_packed, schema)
