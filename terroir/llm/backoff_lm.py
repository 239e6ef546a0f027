"""Language-model scores of documents: word pairs with stupid backoff, counted over all documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terroir.llm import words
from terroir.llm.tables import saved

#: Frequent words whose counts every task holds (16 MB with their hashes); counts of rarer words are joined.
VOCABULARY = 1 << 20
#: What a pair that no other document has is worth, compared with its second word alone.
BACKOFF = 0.4


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in words.blocks(batches):
        found, counts = np.unique(words.word_hashes(batch.column(0))[0], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(counts)], ["word", "n"])


def vocabulary(counts: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Sorted hashes of the most frequent words in ``counts(word, n)``, their counts, and the uses of all words.

    All words with a given count are in or out together, so there are fewer than ``size`` words.
    """
    by_count = counts.groupBy(F.least("n", F.lit(100_000)).alias("n")).agg(F.count("*").alias("kinds"), F.sum("n").alias("uses"))
    least, kinds = 100_001, 0
    rows = sorted(by_count.collect(), reverse=True)
    for n, more, _ in rows:
        if kinds + more >= size:
            break
        least, kinds = n, kinds + more
    kept = counts.filter(F.col("n") >= least).toArrow()
    hashes, uses = kept["word"].to_numpy().view(np.uint64), kept["n"].to_numpy()
    order = np.argsort(hashes)
    return hashes[order], uses[order], sum(r.uses for r in rows)


def _rare(hashes: np.ndarray) -> np.ndarray:
    """Negative numbers for hashes, apart from the places of frequent words and pairs of these."""
    return (hashes | np.uint64(1 << 63)).view(np.int64)


def _rare_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([pa.array(_rare(batch.column(0).to_numpy().view(np.uint64))), batch.column(1)], ["word", "n"])


def score(docs: DataFrame, frequent: int = VOCABULARY) -> DataFrame:
    """``doc_id``, ``n_words`` and ``score``: the mean natural log of the backoff score of each word of the whole text.

    A word after another scores the share of that pair among all uses of the first word in the other documents; where
    they do not have the pair, ``BACKOFF`` times the share of the word among all words.  Pairs are counted over all of
    ``docs``, less the document's own uses, so no text vouches for itself; exact copies vouch for each other.  Higher
    scores mean more ordinary text.  A null, empty or blank text has no words and a null score.  ``docs`` needs
    ``doc_id`` and ``text``.  Rows that share a ``doc_id`` get one score for all their words and vouch for each other as
    copies do; rows without a ``doc_id`` are left out.

    Every word has its own count.  Those of fewer than ``frequent`` words are at hand in each task, which keeps the
    words and pairs that most texts share out of the joins; rarer words are found by their hashes.
    """
    docs = docs.filter("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    counts = saved(docs.select("text").mapInArrow(_word_counts, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "words")
    known, uses, total_uses = vocabulary(counts, frequent)
    # a rare word counts as used once until its own count is joined
    shared = docs.sparkSession.sparkContext.broadcast((known, np.log(np.append(uses, 1))))
    log_all, log_backoff = float(np.log(max(1, total_uses))), float(np.log(BACKOFF))

    def numbered(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Places of frequent words and negative numbers of rare ones, and the offsets per text."""
        known, _ = shared.value
        hashes, ends = words.word_hashes(column)
        place = np.searchsorted(known, hashes)
        found = place < len(known)
        found[found] = known[place[found]] == hashes[found]
        return np.where(found, place, _rare(hashes)), ends

    def log_uses(word: np.ndarray) -> np.ndarray:
        return shared.value[1][np.where(word < 0, -1, word)]

    def uses_by_text(batches: Iterator[pa.RecordBatch], single: bool) -> Iterator[pa.RecordBatch]:
        """How often each text has each pair, with the words of pairs that hold a rare one; or also each rare word (``single``)."""
        for batch in words.blocks(batches):
            word, ends = numbered(batch.column(1))
            owner = np.repeat(np.arange(batch.num_rows), np.diff(ends))
            same = np.flatnonzero(owner[1:] == owner[:-1])
            before, after = word[same], word[same + 1]
            pair = before << 21 | after
            rare = np.flatnonzero((before < 0) | (after < 0))
            pair[rare] = _rare(words.mix(words.mix(before[rare].view(np.uint64)) + after[rare].view(np.uint64)))
            at = same
            if single:
                alone = np.flatnonzero(word < 0)
                pair, at = np.append(pair, word[alone]), np.append(at, alone)
            owner = owner[at]
            order = np.lexsort((pair, owner))
            pair, owner = pair[order], owner[order]
            first = np.flatnonzero(np.append(True, (pair[1:] != pair[:-1]) | (owner[1:] != owner[:-1]))[: len(pair)])
            pair, n = pair[first], np.diff(np.append(first, len(pair)))
            if single:
                columns = {"doc_id": batch.column(0).to_numpy()[owner[first]], "pair": pair, "n": n}
            else:
                at, usual = at[order[first]], pair >= 0
                columns = {"pair": pair, "n": n, "before": pa.array(word[at], mask=usual), "after": pa.array(word[at + 1], mask=usual)}
            yield pa.RecordBatch.from_pydict(columns)

    def alone(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.blocks(batches):
            word, ends = numbered(batch.column(1))
            sums = np.concatenate([[0.0], np.cumsum(log_uses(word) - log_all)])
            count = np.diff(ends)
            total = sums[ends[1:]] - sums[ends[:-1]] + np.maximum(count - 1, 0) * log_backoff
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(count), pa.array(total)], ["doc_id", "n_words", "alone"])

    def gains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """What a pair adds over its second word alone, but for the logs of its own count and those of its rare words."""
        for batch in batches:
            pair = batch.column(0).to_numpy()
            before, after = (batch.column(i).fill_null(0).to_numpy() for i in (2, 3))
            before, after = np.where(pair < 0, before, pair >> 21), np.where(pair < 0, after, pair & (1 << 21) - 1)
            gain = log_all - log_backoff - log_uses(before) - log_uses(after)
            rare = [pa.array(word, mask=word >= 0) for word in (before, after)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(gain), *rare], ["pair", "total", "gain", "before", "after"])

    table = docs.mapInArrow(lambda b: uses_by_text(b, False), "pair long, n long, before long, after long").groupBy("pair")
    table = table.agg(F.sum("n").alias("total"), F.count("*").alias("docs"), F.min("before").alias("before"), F.min("after").alias("after"))
    table = table.filter("docs > 1").select("pair", "total", "before", "after")
    table = saved(table.mapInArrow(gains, "pair long, total long, gain double, before long, after long"), "pairs")

    # words used once add log 1, and no other text can share their pairs
    rare = counts.filter(F.col("n").between(2, int(uses.min()) - 1 if len(uses) else 2**62)).mapInArrow(_rare_words, "word long, n long")
    held = table.filter("pair < 0").select("pair", F.explode(F.array_compact(F.array("before", "after"))).alias("word"))
    held = held.join(rare, "word").groupBy("pair").agg(F.sum(F.log("n")).alias("held"))
    usual = table.filter("pair >= 0").select("pair", "total", "gain")
    unusual = table.filter("pair < 0").join(held, "pair").select("pair", "total", F.col("gain") - F.col("held"))
    single = rare.select("word", F.lit(None).cast("long"), F.log("n"))
    values = usual.union(unusual).union(single)

    used = docs.mapInArrow(lambda b: uses_by_text(b, True), "doc_id long, pair long, n long")
    own = F.coalesce(F.log(F.col("total") - F.col("n")), F.lit(0.0))
    seen = used.join(values, "pair").groupBy("doc_id").agg(F.sum(F.col("n") * (own + F.col("gain"))).alias("seen"))
    texts = docs.mapInArrow(alone, "doc_id long, n_words long, alone double").groupBy("doc_id")
    texts = texts.agg(F.sum("n_words").alias("n_words"), F.sum("alone").alias("alone")).join(seen, "doc_id", "left")
    total = F.col("alone") + F.coalesce("seen", F.lit(0.0))
    return texts.select("doc_id", "n_words", F.when(F.col("n_words") > 0, total / F.col("n_words")).alias("score"))
