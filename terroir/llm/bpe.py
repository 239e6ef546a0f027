"""Byte-pair encoding of whole texts, fragment by fragment, and decoding.

Byte pairs that occur inside no vocabulary token mark places that no merge can cross.  Texts are cut there and where
the tokenizer itself parts words, each distinct fragment is encoded once, and the ids are put together again.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from terroir.llm import words

#: Fragments whose ids a worker keeps at most.
CACHED_FRAGMENTS = 1_000_000
_BLANK, _LETTER, _DIGIT, _MARK, _ODD = range(5)
_KIND = np.full(256, _ODD, np.uint8)
_KIND[33:127] = _MARK
_KIND[[32, *range(9, 14)]] = _BLANK
_KIND[[*range(65, 91), *range(97, 123)]] = _LETTER
_KIND[48:58] = _DIGIT
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_INNER = np.uint64(0x5851F42D4C957F2D)


def byte_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable Latin-1 characters stand for
    themselves, and those from U+0100 on for the other bytes in order."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class HashTable:
    """Numbers 0, 1, 2, ... of 64-bit hashes in order of arrival; whole arrays are looked up at once."""

    def __init__(self, room: int) -> None:
        bits = (2 * room).bit_length()
        self.keys, self.numbers = np.zeros(1 << bits, np.uint64), np.full(1 << bits, -1, np.int32)
        self.mask, self.size = np.uint64((1 << bits) - 1), 0

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each hash, -1 for unknown ones."""
        slot = hashes & self.mask
        found = self.numbers[slot]
        open_ = np.flatnonzero((self.keys[slot] != hashes) & (found >= 0))
        while len(open_):
            slot[open_] = (slot[open_] + np.uint64(1)) & self.mask
            found[open_] = self.numbers[slot[open_]]
            open_ = open_[(self.keys[slot[open_]] != hashes[open_]) & (found[open_] >= 0)]
        return found

    def add(self, hashes: np.ndarray) -> None:
        """Number distinct, unknown hashes."""
        numbers = np.arange(self.size, self.size + len(hashes), dtype=np.int32)
        self.size += len(hashes)
        slot = hashes & self.mask
        while len(hashes):
            free = np.flatnonzero(self.numbers[slot] < 0)
            self.numbers[slot[free]] = numbers[free]  # the last writer of a slot keeps it
            left = self.numbers[slot] != numbers
            self.keys[slot[~left]] = hashes[~left]
            hashes, numbers, slot = hashes[left], numbers[left], (slot[left] + np.uint64(1)) & self.mask


class KnownIds:
    """Token ids by the hash of what was encoded, within a fixed memory size."""

    def __init__(self) -> None:
        self._clear()

    def _clear(self, room: int = CACHED_FRAGMENTS) -> None:
        self.known = HashTable(room)
        self.ids, self.starts = np.zeros(1 << 20, np.uint32), np.zeros(room + 1, np.int64)

    def lookup(self, hashes: np.ndarray, encode: Callable[[np.ndarray], list[list[int]]]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all items in order, and each item's offsets in them; ``encode`` gives those of items not yet known."""
        place = self.known.find(hashes)
        new = np.flatnonzero(place < 0)
        if len(new):
            distinct, first = np.unique(hashes[new], return_index=True)
            first = new[first]
            if self.known.size + len(distinct) > CACHED_FRAGMENTS or self.starts[self.known.size] > 8 * CACHED_FRAGMENTS:
                distinct, first = np.unique(hashes, return_index=True)
                self._clear(max(CACHED_FRAGMENTS, len(distinct)))  # one long text may hold more
            self._learn(distinct, encode(first))
            place = self.known.find(hashes)
        begin, length = self.starts[place], self.starts[place + 1] - self.starts[place]
        total = np.concatenate([[0], np.cumsum(length)])
        return self.ids[np.repeat(begin - total[:-1], length) + np.arange(total[-1])], total

    def _learn(self, hashes: np.ndarray, found: list[list[int]]) -> None:
        size, used = self.known.size, self.starts[self.known.size]
        upto = used + np.cumsum(np.fromiter(map(len, found), np.int64, len(found)))
        self.starts[size + 1 : size + 1 + len(found)] = upto
        if upto[-1] > len(self.ids):
            self.ids = np.append(self.ids, np.zeros(max(len(self.ids), int(upto[-1])), np.uint32))
        self.ids[used : upto[-1]] = np.fromiter(chain.from_iterable(found), np.uint32, upto[-1] - used)
        self.known.add(hashes)


class FragmentEncoder:
    """Ids of whole texts for a lower-casing tokenizer that drops white space, marks word ends with a suffix, and parts
    letters, single digits and other characters, with English contractions such as ``'s`` kept whole.

    Words with characters outside ASCII, and those that could hold special tokens, are single fragments: what happens
    to them is left to the tokenizer.
    """

    def __init__(self, tokenizer_json: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        spec = json.loads(tokenizer_json)
        spec["truncation"] = spec["padding"] = None
        self.tokenizer = Tokenizer.from_str(json.dumps(spec))
        suffix = spec["model"]["end_of_word_suffix"] or ""
        alphabet = byte_alphabet()
        self.inside = np.zeros((256, 256), bool)
        for token in spec["model"]["vocab"]:
            raw = [alphabet[c] for c in token.removesuffix(suffix)]
            self.inside[raw[:-1], raw[1:]] = True
        # the same merges for fragments that don't end a word
        spec["model"]["end_of_word_suffix"] = spec["normalizer"] = None
        spec["added_tokens"] = []
        spec["pre_tokenizer"] = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}
        self.inner = Tokenizer.from_str(json.dumps(spec))
        self.known = KnownIds()

    def fragments(self, data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Lower-cased bytes; start and stop of every fragment in them; whether it ends a word."""
        kind = _KIND[data]
        filled = kind != _BLANK
        border = np.zeros(len(data) + 1, bool)
        border[ends] = True
        after = np.append(True, ~filled) | border  # nothing of the same word before this byte
        first = filled & after[:-1]
        last = filled & np.append(after[1:-1] | ~filled[1:], True)
        begin, stop = np.flatnonzero(first), np.flatnonzero(last) + 1
        special = np.flatnonzero((data[:-1] == ord("<")) & (data[1:] == ord("|")))
        said = _LOWER[data]
        for word in np.unique(np.searchsorted(begin, special, "right") - 1).tolist():
            said[begin[word] : stop[word]] = data[begin[word] : stop[word]]
        odd = np.concatenate([np.flatnonzero(kind == _ODD), special])
        whole = np.zeros(len(begin), bool)
        whole[np.searchsorted(begin, odd, "right") - 1] = True

        new = first.copy()  # starts of what the tokenizer takes as a word
        new[1:] |= filled[1:] & ((kind[1:] != kind[:-1]) | (kind[1:] == _DIGIT))
        quote = np.flatnonzero(new & (data == ord("'")))
        ahead = np.append(said, np.zeros(3, np.uint8))
        inner = np.append(~first, np.zeros(3, bool)) & np.append(filled, np.zeros(3, bool))  # goes on with the word
        one, two = ahead[quote + 1], ahead[quote + 2]
        short = inner[quote + 1] & np.isin(one, list(b"stmd"))
        long = inner[quote + 1] & inner[quote + 2] & np.isin(one * np.uint64(256) + two, [a * 256 + b for a, b in (b"re", b"ve", b"ll")])
        new[quote[short | long] + 1] = False
        for rest in (quote[short] + 2, quote[long] + 3):
            new[rest[inner[rest]]] = True

        cut = new.copy()
        cut[1:] |= ~self.inside[said[:-1], said[1:]] & filled[1:]
        plain = np.repeat(~whole, stop - begin)
        at = np.flatnonzero(filled)
        cut[at[~plain]] = False
        cut[begin] = True
        starts = np.flatnonzero(cut)
        following = np.append(starts[1:], len(data))
        word = np.searchsorted(begin, starts, "right") - 1
        stops = np.minimum(following, stop[word])
        closing = (stops == stop[word]) | np.append(new, True)[stops]
        return said, starts, stops, closing

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a text column, and each text's offsets in them."""
        data, ends = words.utf8(column)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(ends), np.int64)
        said, starts, stops, closing = self.fragments(data, ends)
        hashes = words.range_hashes(said, starts, stops)
        hashes[~closing] ^= _INNER
        raw = said.tobytes()

        def new_ids(which: np.ndarray) -> list[list[int]]:
            which = which.tolist()
            found: dict[int, list[int]] = {}
            for tokenizer, ending in ((self.tokenizer, True), (self.inner, False)):
                own = [i for i in which if closing[i] == ending]
                texts = [raw[starts[i] : stops[i]].decode() for i in own]
                found.update(zip(own, (e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False))))
            return [found[i] for i in which]

        ids, total = self.known.lookup(hashes, new_ids)
        return ids, total[np.searchsorted(starts, ends)]


_encoders: dict[int, FragmentEncoder] = {}


def encoder(tokenizer_json: str) -> FragmentEncoder:
    """The encoder of this worker process; it and its known fragments serve all tasks of the worker."""
    key = hash(tokenizer_json)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = FragmentEncoder(tokenizer_json)
    return _encoders[key]


def encode(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Token ids of every whole text: ``doc_id`` and ``ids``.

    One row for each input row, whether its ``doc_id`` is null, repeated or not; a null or empty text has no ids.  Other
    columns are ignored.  ``tokenizer_json`` is the content of a tokenizer file as :class:`FragmentEncoder` describes it;
    its truncation and padding are not used.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(tokenizer_json)
        for batch in words.blocks(batches):
            ids, ends = tokens.encode(batch.column(1))
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column(0), lists], ["doc_id", "ids"])

    docs = docs.select("doc_id", "text")
    return docs.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def _same_lists(lists: pa.Array, values: pa.Array) -> pa.Array:
    """Lists as long as ``lists``, null where these are, of new values."""
    lengths = pc.fill_null(pc.list_value_length(lists), 0).to_numpy()
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(lengths)), pa.int32()), values, mask=lists.is_null())


def decode(encoded: DataFrame, tokenizer_json: str) -> DataFrame:
    """Add ``decoded``, the text that the tokenizer makes of ``ids``, special tokens included; null ids give null."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = encoder(tokenizer_json).tokenizer
        size = tokenizer.get_vocab_size(with_added_tokens=True)
        tokens = pa.array([tokenizer.id_to_token(i) for i in range(size)], pa.string())
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                ids = part.column("ids")
                if tokenizer.decoder is None:  # then a text is its tokens with spaces between them
                    texts = pc.binary_join(_same_lists(ids, tokens.take(ids.flatten())), " ")
                else:
                    texts = tokenizer.decode_batch([i or [] for i in ids.to_pylist()], skip_special_tokens=False)
                    texts = pc.if_else(ids.is_valid(), pa.array(texts, pa.string()), None)
                yield pa.RecordBatch.from_arrays([*part.columns, texts], [*part.schema.names, "decoded"])

    encoded = encoded.drop("decoded")
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema.fields]
    return encoded.mapInArrow(run, ", ".join([*fields, "decoded string"]))
