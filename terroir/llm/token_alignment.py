"""Which tokens of two tokenizers cover the same bytes of a text, and how often two tokens meet in the corpus.

Inside a task, Arrow does the work: token lists are flattened with their parent rows, byte lengths are summed per text,
and the two token tables are joined on text and end byte.  Spark merges the counts of all tasks.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terroir.llm import words
from terroir.llm.bpe import KnownIds, byte_alphabet
from terroir.llm.tables import saved

#: How a byte-level tokenizer parts text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Texts are aligned together, and their token pairs counted, up to about this many bytes.
BLOCK_BYTES = 1_000_000
_DOCUMENT = "doc_id: {}, block long, n_a long, n_b long, n_groups long, n_links long, groups string, links array<int>"
_PAIRS = "pairs array<struct<a: int, b: int, docs: long>>"


class ByteTokens:
    """A byte-level vocabulary whose ids follow the order of its merges."""

    def __init__(self, tokenizer_json: str) -> None:
        import tiktoken

        alphabet = byte_alphabet()
        special = {token["content"] for token in json.loads(tokenizer_json)["added_tokens"]}
        vocabulary = json.loads(tokenizer_json)["model"]["vocab"]
        ranks = {bytes(alphabet[c] for c in token): i for token, i in vocabulary.items() if token not in special}
        self.encoding = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            tokens[i] = token
        self.tokens, self.known = pa.array(tokens, pa.binary()), KnownIds()

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self.encoding.encode_ordinary(" " + text) for text in texts]


class PieceTokens:
    """A sentencepiece model, which puts a space before each text itself."""

    def __init__(self, model: bytes) -> None:
        from sentencepiece import SentencePieceProcessor

        self.processor = SentencePieceProcessor(model_proto=model)
        count = self.processor.get_piece_size()
        pieces = [self.processor.id_to_piece(i) for i in range(count)]
        self.tokens = pa.array(
            [bytes([int(p[3:5], 16)]) if self.processor.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)],
            pa.binary(),
        )

        self.known, self.space = KnownIds(), [self.processor.piece_to_id("▁")]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [ids or self.space for ids in self.processor.encode(texts, num_threads=1)]


_loaded: dict[int, tuple[ByteTokens, PieceTokens]] = {}


def _tokenizers(tokenizer_json: str, piece_model: bytes) -> tuple[ByteTokens, PieceTokens]:
    """Both tokenizers of this worker process, which serve all its tasks."""
    key = hash((tokenizer_json, piece_model))
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = ByteTokens(tokenizer_json), PieceTokens(piece_model)
    return _loaded[key]


def _lists(values: pa.Array, ends: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all texts, start and stop of every word in them, and each text's offsets among the words.

    A word begins after a space that follows no white space: no token of either tokenizer goes on past such a space, and
    both put it before the word.  After characters that could be white space outside ASCII, no word begins.
    """
    data, ends = words.utf8(texts)
    padded = np.concatenate([np.full(3, 32, np.uint8), data])
    last, second, third = padded[2:-1], padded[1:-2], padded[:-3]
    wide = (last >= 0x80) & ((second == 0xC2) | np.isin(third, [0xE1, 0xE2, 0xE3]))
    cut = (data == 32) & ~words.BLANK[last] & ~wide
    begin = ends[:-1][np.diff(ends) > 0]
    cut[begin] = False
    place = np.flatnonzero(cut)
    at = np.concatenate([begin, place])
    order = np.argsort(at, kind="stable")
    skip = np.repeat([0, 1], [len(begin), len(place)])[order]
    at = at[order]
    return data, at + skip, np.append(at[1:], len(data))[: len(at)], np.searchsorted(at, ends)


def _encoded(texts: pa.Array, tokenizer: ByteTokens | PieceTokens) -> pa.Array:
    """Ids of every text; each distinct word is encoded once."""
    data, starts, stops, ends = _words(texts)
    raw = data.tobytes()
    new_ids = lambda which: tokenizer.encode([raw[a:b].decode() for a, b in zip(starts[which].tolist(), stops[which].tolist())])
    ids, total = tokenizer.known.lookup(words.range_hashes(data, starts, stops), new_ids)
    return _lists(pa.array(ids.astype(np.int32)), total[ends])


def _token_lists(texts: pa.Array, tokenizers: tuple[ByteTokens, PieceTokens]) -> list[pa.Array]:
    """Ids of every text by both tokenizers; none where the tokens of either don't spell a space and the text."""
    said = pc.binary_join_element_wise("", texts, " ").cast(pa.binary())
    lists, right = [], pc.not_equal(texts, "")
    for tokenizer in tokenizers:
        ids = _encoded(texts, tokenizer)
        spelled = pc.binary_join(_lists(tokenizer.tokens.take(ids.flatten()), ids.offsets.to_numpy()), b"")
        right = pc.and_(right, pc.equal(spelled, said))
        lists.append(ids)
    nothing = pa.scalar([], pa.list_(pa.int32()))
    return [pc.if_else(right, ids, nothing) for ids in lists]


def _ends(ids: pa.Array, tokens: pa.Array, name: str) -> pa.Table:
    """Every token of ``ids`` with its text, the byte of the text at which it ends, and its id."""
    flat, text = pc.list_flatten(ids), pc.list_parent_indices(ids)
    upto = pc.cumulative_sum(pc.cast(pc.binary_length(tokens), pa.int64()).take(flat))
    before = np.append(0, upto.to_numpy())[ids.offsets.to_numpy()[:-1]]  # bytes of all texts before each text
    end = pc.subtract(upto, pa.array(before).take(text))
    return pa.table({"text": text, "end": end, name: flat})


def aligned(ids_a: pa.Array, ids_b: pa.Array, tokens_a: pa.Array, tokens_b: pa.Array) -> pa.Table:
    """``text, end, a, b, cut``: one row per two tokens that overlap, in order; ``cut`` where both end.

    Every end of a token closes one stretch of bytes that a single token of each side covers, so the joined ends are
    the links: where only one side ends, the other's token is that of its next end.
    """
    a, b = _ends(ids_a, tokens_a, "a"), _ends(ids_b, tokens_b, "b")
    both = a.join(b, ["text", "end"], join_type="full outer", use_threads=False).sort_by([("text", "ascending"), ("end", "ascending")])
    both = both.combine_chunks()
    cut = pc.and_(pc.is_valid(both["a"]), pc.is_valid(both["b"]))
    return pa.table(
        {
            "text": both["text"],
            "end": both["end"],
            "a": pc.fill_null_backward(both["a"]),
            "b": pc.fill_null_backward(both["b"]),
            "cut": cut,
            "ends_a": pc.is_valid(both["a"]),
            "ends_b": pc.is_valid(both["b"]),
        }
    )


def _group_texts(links: pa.Table, texts: int) -> pa.Array:
    """``a1,a2|b1;a3|b2`` for every text: the ids between two common ends, both sides in order."""
    cut = links["cut"].to_numpy()
    group = np.cumsum(cut) - cut
    sides = []
    for side in "ab":
        own = links["ends_" + side].to_numpy()
        counts = np.bincount(group[own], minlength=int(cut.sum()))
        ids = pc.cast(links[side].filter(pa.array(own)).combine_chunks(), pa.string())
        sides.append(pc.binary_join(_lists(ids, np.append(0, np.cumsum(counts))), ","))
    groups = pc.binary_join_element_wise(*sides, "|")
    counts = np.bincount(links["text"].to_numpy()[cut], minlength=texts)
    return pc.binary_join(_lists(groups, np.append(0, np.cumsum(counts))), ";")


def _align_block(batch: pa.RecordBatch, tokenizers: tuple[ByteTokens, PieceTokens], block: int, digest: bool) -> pa.RecordBatch:
    ids = _token_lists(batch.column(1).cast(pa.string()).fill_null(""), tokenizers)
    links = aligned(*ids, *(t.tokens for t in tokenizers))
    rows = batch.num_rows
    text = links["text"].to_numpy()
    n_links = np.bincount(text, minlength=rows)
    groups = _group_texts(links, rows)
    if digest:
        groups = pa.array([g and sha256(g.encode()).hexdigest() for g in groups.to_pylist()], pa.string())
    # each pair of ids gets a number within the block, and is counted once per text
    met = links.select(["text", "a", "b"]).group_by(["text", "a", "b"], use_threads=False).aggregate([])
    pairs = met.group_by(["a", "b"], use_threads=False).aggregate([([], "count_all")]).combine_chunks()
    keys, known = (t["a"].to_numpy().astype(np.int64) << 32 | t["b"].to_numpy() for t in (links, pairs))
    order = np.argsort(known)
    number = order[np.searchsorted(known, keys, sorter=order)] if len(known) else keys
    listed = pa.StructArray.from_arrays([c.combine_chunks() for c in pairs.columns], ["a", "b", "docs"])
    return pa.RecordBatch.from_arrays(
        [
            batch.column(0),
            pa.array(np.full(rows, block)),
            *(pc.cast(pc.list_value_length(i), pa.int64()) for i in ids),
            pa.array(np.bincount(text[links["cut"].to_numpy()], minlength=rows)),
            pa.array(n_links),
            groups,
            _lists(pa.array(number, pa.int32()), np.append(0, np.cumsum(n_links))),
            _lists(listed, np.append([0], np.full(rows, len(listed)))),  # with the first text of the block
        ],
        ["doc_id", "block", "n_a", "n_b", "n_groups", "n_links", "groups", "links", "pairs"],
    )


def _with_counts(docs: pa.Table, counts: pa.Table) -> pa.Table:
    """Sum up the corpus counts of each text's links; both tables are of one block."""
    counts = counts.sort_by("number")
    links, docs = docs["links"].combine_chunks(), docs.drop_columns(["links", "block"])
    text, number = pc.list_parent_indices(links), pc.list_flatten(links)
    for name, column in (("n_best", "best"), ("count_sum", "docs")):
        upto = np.append(0, np.cumsum(counts[column].to_numpy()[number.to_numpy()], dtype=np.int64))
        ends = np.searchsorted(text.to_numpy(), np.arange(len(links) + 1))
        docs = docs.append_column(name, pa.array(np.diff(upto[ends])))
    return docs


def align(docs: DataFrame, tokenizer_json: str, piece_model: bytes, digest: bool = False) -> DataFrame:
    """How the tokens of two tokenizers lie over each other in every whole text.

    A is the byte-level tokenizer ``tokenizer_json`` (a file's content), B the sentencepiece model ``piece_model``; both
    read a space and then the text.  One row per row of ``docs``, whose ``doc_id`` may repeat or be null; other columns
    than ``doc_id`` and ``text`` are ignored.  A text that is null or empty, or that the tokens of one side don't spell
    exactly, has no tokens.

    ``n_a``, ``n_b``
        tokens of each side
    ``n_groups``, ``groups``
        stretches between bytes where tokens of both sides end, as ``a1,a2|b1;a3|b2``; with ``digest``, the SHA-256 of
        that in hex, or '' without tokens
    ``n_links``
        pairs of an A and a B token that share a byte
    ``n_best``, ``count_sum``
        links whose two ids meet in as many texts of ``docs`` as the A id meets any B id in, and the sum over all links
        of the number of texts in which their two ids meet
    """
    doc_id = docs.schema["doc_id"].dataType.simpleString()
    document = _DOCUMENT.format(doc_id)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = _tokenizers(tokenizer_json, piece_model)
        block = TaskContext.get().partitionId() << 32
        for batch in words.blocks(batches, size=BLOCK_BYTES):
            yield _align_block(batch, tokenizers, block, digest)
            block += 1

    found = saved(docs.select("doc_id", "text").mapInArrow(run, f"{document}, {_PAIRS}"), "alignment")
    met = found.select("block", F.posexplode("pairs").alias("number", "p")).select("block", "number", "p.*")
    counts = saved(met.groupBy("a", "b").agg(F.sum("docs").alias("docs")), "token-pairs")
    most = F.broadcast(counts.groupBy("a").agg(F.max("docs").alias("most")))  # at most one row per vocabulary entry
    counts = counts.join(most, "a").select("a", "b", "docs", (F.col("docs") == F.col("most")).cast("long").alias("best"))
    numbered = met.drop("docs").join(counts, ["a", "b"]).select(F.col("block").alias("of_block"), "number", "docs", "best")
    out = document.replace("block long, ", "").replace(", links array<int>", "") + ", n_best long, count_sum long"
    return found.drop("pairs").groupBy("block").cogroup(numbered.groupBy("of_block")).applyInArrow(_with_counts, out)
