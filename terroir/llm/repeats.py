"""Removal of byte strings that occur more than once, from a parse of all texts into phrases at hash triggers."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terroir.llm import words
from terroir.llm.tables import saved

#: A repeated string has at least ``LENGTH`` bytes.  Its trigger is the least hash of ``GRAM`` bytes among its first ``REACH``.
LENGTH, REACH, GRAM = 200, 100, 12
#: Bits of the filters that tell tasks which phrases to send on: 16 MB, whatever the input.
FILTER_BITS = 1 << 27


class Parse:
    """The phrases of a block of texts.

    Every position where a string of ``LENGTH`` bytes can start belongs to the trigger of that string.  Positions in a row
    with one trigger make a phrase.  The trigger depends on the string alone, so equal strings have theirs at the same
    distance, wherever they stand.
    """

    def __init__(self, column: pa.Array) -> None:
        data, ends = words.utf8(column)
        letter = words.mix(np.arange(1, 257, dtype=np.uint64))
        self.sums = np.concatenate([np.zeros(1, np.uint64), letter[data] * words.powers(words._BASE, len(data))[: len(data)]])
        np.cumsum(self.sums, out=self.sums)
        starts = np.zeros(0, np.int64)
        if len(data) >= LENGTH:
            grams = np.arange(len(data) - GRAM + 1)
            best = self.hashes(grams, grams + GRAM) & np.uint64(2**64 - 2**30) | grams.astype(np.uint64)
            reach = 1
            while reach < REACH:  # the least of each 2, 4, 8 ... neighbours
                step = min(reach, REACH - reach)
                best = np.minimum(best[:-step], best[step:])
                reach += step
            room = np.repeat(ends[1:], np.diff(ends))[: len(best)] - np.arange(len(best))
            fits = room >= LENGTH
            trigger = (best & np.uint64(2**30 - 1)).astype(np.int64)
            fresh = fits.copy()
            fresh[1:] &= ~fits[:-1] | (trigger[1:] != trigger[:-1])
            inner = ends[1:-1][ends[1:-1] < len(fresh)]
            fresh[inner] = fits[inner]
            starts = np.flatnonzero(fresh)
            number = np.cumsum(fresh) - 1
            lengths = np.bincount(number[fits], minlength=len(starts))
            self.trigger = trigger[starts]
        self.starts = starts
        self.stops = starts + lengths if len(starts) else starts
        self.text = np.searchsorted(ends, starts, "right") - 1
        self.offsets = ends[self.text]
        if not len(starts):
            self.trigger = starts

    def hashes(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Hashes of the byte strings from ``starts`` up to ``stops``."""
        return words.mix((self.sums[stops] - self.sums[starts]) * words.powers(words._UNBASE, len(self.sums))[starts])

    def heads(self) -> np.ndarray:
        """Hash of what all strings of a phrase share: the bytes from its trigger to the end of the shortest."""
        return self.hashes(self.trigger, self.trigger + LENGTH - REACH + 1)

    def wholes(self) -> np.ndarray:
        """Hash of all bytes that the strings of a phrase cover, and where its trigger stands in them."""
        before = (self.trigger - self.starts).astype(np.uint64)
        return words.mix(self.hashes(self.starts, self.stops + LENGTH - 1) + before)


def _mapped(docs: DataFrame, rows: Callable[[Parse, pa.Array], dict], schema: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.blocks(batches):
            parse = Parse(batch.column(1))
            if len(parse.starts):
                yield pa.RecordBatch.from_pydict({k: pa.array(v) for k, v in rows(parse, batch.column(0)).items()})

    return docs.mapInArrow(run, schema)


def _owner(parse: Parse, ids: pa.Array) -> np.ndarray:
    return ids.to_numpy(zero_copy_only=False)[parse.text]


def _filter_of(hashes: DataFrame) -> np.ndarray:
    """A bit table of the column ``h``; it has ``FILTER_BITS`` bits however many hashes there are."""
    bit = F.pmod("h", F.lit(FILTER_BITS))
    one = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(bit, F.lit(64)).cast("int"))
    cells = hashes.groupBy(F.shiftright(bit, 6).alias("cell")).agg(F.bit_or(one).alias("bits"))
    table = np.zeros(FILTER_BITS // 64, np.int64)
    found = cells.toArrow()
    table[found["cell"].to_numpy()] = found["bits"].to_numpy()
    return table


def _passes(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    bit = hashes.view(np.int64) % FILTER_BITS
    return (table[bit >> 6] >> (bit & 63)) & 1 == 1


def _place_hash(owner: np.ndarray, start: np.ndarray) -> np.ndarray:
    return words.mix(words.mix(owner.astype(np.uint64)) + start.astype(np.uint64))


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``(doc_id, start, stop)``: bytes covered by strings of ``LENGTH`` bytes that also start elsewhere; spans may overlap.

    First, phrases are counted by what their strings share; only those that occur again go on.  Among these, phrases
    equal in all their bytes repeat as a whole.  The rest, such as the edges of a copied passage, is settled string by
    string, with each different phrase represented once, so a passage in very many texts costs no more than its edges.
    """
    spark = docs.sparkSession
    heads = _mapped(docs, lambda p, ids: {"h": p.heads().view(np.int64)}, "h long")
    again = spark.sparkContext.broadcast(_filter_of(heads.groupBy("h").count().filter("count > 1")))

    def candidates(parse: Parse, ids: pa.Array) -> dict:
        head = parse.heads()
        keep = _passes(again.value, head)
        start = parse.starts - parse.offsets
        columns = _owner(parse, ids), start, start + parse.stops - parse.starts, head.view(np.int64), parse.wholes().view(np.int64)
        return dict(zip(("doc_id", "start", "stop", "head", "whole"), (c[keep] for c in columns)))

    found = saved(_mapped(docs, candidates, "doc_id long, start long, stop long, head long, whole long"), "phrases")
    kinds = found.groupBy("head", "whole").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "start")).alias("one"))
    kinds = saved(kinds, "kinds")
    whole = found.join(kinds.filter("n > 1").select("head", "whole"), ["head", "whole"], "left_semi")

    mixed = kinds.groupBy("head").agg(F.count("*").alias("kinds")).filter("kinds > 1").select("head")
    ones = saved(kinds.join(mixed, "head").select("one.doc_id", "one.start", "n"), "edges")

    def place_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = _place_hash(batch.column(0).to_numpy(), batch.column(1).to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64))], ["h"])

    def placed(phrases: DataFrame) -> Broadcast:
        return spark.sparkContext.broadcast(_filter_of(phrases.select("doc_id", "start").mapInArrow(place_hashes, "h long")))

    def strings(parse: Parse, ids: pa.Array, places: np.ndarray) -> dict:
        owner, start = _owner(parse, ids), parse.starts - parse.offsets
        keep = np.flatnonzero(_passes(places, _place_hash(owner, start)))
        lengths = (parse.stops - parse.starts)[keep]
        which = np.repeat(keep, lengths)
        place = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        at = parse.starts[which] + place
        return {"doc_id": owner[which], "start": at - parse.offsets[which], "h": parse.hashes(at, at + LENGTH).view(np.int64)}

    edges, single = placed(ones), placed(ones.filter("n = 1"))
    counted = _mapped(docs, lambda p, ids: {"h": strings(p, ids, edges.value)["h"]}, "h long")
    twice = saved(counted.groupBy("h").count().filter("count > 1").select("h"), "strings")
    likely = spark.sparkContext.broadcast(_filter_of(twice))

    def repeated(parse: Parse, ids: pa.Array) -> dict:
        rows = strings(parse, ids, single.value)
        keep = _passes(likely.value, rows["h"])
        return {k: v[keep] for k, v in rows.items()}

    edge = _mapped(docs, repeated, "doc_id long, start long, h long").join(twice, "h", "left_semi")
    edge = edge.select("doc_id", "start", (F.col("start") + LENGTH).alias("stop"))
    return whole.select("doc_id", "start", (F.col("stop") + LENGTH - 1).alias("stop")).union(edge)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (bytes): each text without its repeated strings.

    Texts are taken as UTF-8 bytes.  A byte goes when a string of ``LENGTH`` bytes that covers it starts at any other place
    as well, in the same text or another; all copies go, and strings are judged on the input.  ``n_spans`` counts the
    removed runs.  A null text is empty, and texts shorter than ``LENGTH`` stay whole.  ``doc_id`` names one row; rows
    without it are left out.  Other columns are ignored.
    """
    docs = docs.filter("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    # neighbouring phrases and strings make one span per text and task before the texts are met
    spans = repeated_spans(docs).groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.blocks(batches):
            data, ends = words.utf8(batch.column(1))
            rows = []
            for i, (a, b) in enumerate(zip(ends[:-1], ends[1:])):
                gone = np.zeros(b - a + 1, np.int64)
                spans = batch.column(2)[i].values
                if spans is not None and len(spans):
                    start, stop = (spans.field(k).to_numpy() for k in range(2))
                    np.add.at(gone, start, 1)
                    np.add.at(gone, stop, -1)
                gone = np.cumsum(gone)[:-1] > 0
                runs = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                rows.append((int(b - a), int(gone.sum()), runs, data[a:b][~gone].tobytes()))
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, zip(*rows))], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return docs.join(spans, "doc_id", "left").mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
