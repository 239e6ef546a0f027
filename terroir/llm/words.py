"""Word hashes of whole Arrow columns of text, computed with numpy over the raw UTF-8 bytes.

A word is a run of characters other than space and the control characters tab to carriage return;
A-Z count as a-z.  A word's hash depends on its bytes alone, so equal words have equal hashes in
every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLANK = np.zeros(256, bool)
BLANK[[32, *range(9, 14)]] = True
#: Bytes that part words for features: every ASCII character but letters and digits.
MARKS = np.array([chr(i).isascii() and not chr(i).isalnum() for i in range(256)])
_LETTER = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15 | 5
_UNBASE = pow(_BASE, -1, 2**64)
#: Texts are hashed together up to about this many bytes, which bounds a task's memory.
BLOCK_BYTES = 1_000_000


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits (the 64-bit finaliser of MurmurHash3)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n + 1, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_power_cache: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 ... base**n modulo 2**64; the table grows to the longest block seen."""
    if base not in _power_cache or len(_power_cache[base]) <= n:
        _power_cache[base] = _powers(base, max(n, BLOCK_BYTES))
    return _power_cache[base]


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and each text's offsets in them; a null text is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[ends[0] : ends[-1]], ends - ends[0]


def blocks(batches: Iterator[pa.RecordBatch], text: str = "text", size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into runs of rows whose texts hold about ``size`` bytes (one longer text stays whole)."""
    for batch in batches:
        ends = utf8(batch.column(batch.schema.get_field_index(text)))[1]
        start = 0
        while start < batch.num_rows:
            stop = int(np.searchsorted(ends, ends[start] + size, "right")) - 1
            stop = min(max(stop, start + 1), batch.num_rows)
            yield batch.slice(start, stop - start)
            start = stop


def word_hashes(column: pa.Array, gaps: np.ndarray = BLANK) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and per text the offsets of its words among them.

    ``gaps`` flags the bytes that part words.
    """
    hashes, starts, ends = located_words(*utf8(column), gaps)
    return hashes, np.searchsorted(starts, ends)


def located_words(
    data: np.ndarray, ends: np.ndarray, gaps: np.ndarray = BLANK, fold: bool = True
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes and start bytes of all words in ``data``, and ``ends`` again; ``fold`` makes A-Z count as a-z."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), ends
    word = ~gaps[data]
    first = word.copy()
    first[1:] &= ~word[:-1]
    inner = ends[:-1][ends[:-1] < len(data)]
    first[inner] |= word[inner]
    starts = np.flatnonzero(first)
    letter = np.where(gaps, np.uint64(0), _LETTER)
    if fold:
        letter[65:91] = letter[97:123]
    total = letter[data]
    total *= powers(_BASE, len(data))[: len(data)]
    np.cumsum(total, out=total)
    # gaps add nothing to the sum, so a word's share runs from its start to the next word's start
    before = np.where(starts > 0, total[starts - 1], np.uint64(0))
    after = np.append(before[1:], total[-1]) if len(starts) else before
    hashes = mix((after - before) * powers(_UNBASE, len(data))[starts])
    return hashes, starts, ends


def range_hashes(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Hashes of the byte ranges from ``starts`` to ``stops``; equal bytes have equal hashes."""
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_LETTER[data] * powers(_BASE, len(data))[: len(data)], out=total[1:])
    return mix((total[stops] - total[starts]) * powers(_UNBASE, len(data))[starts])


def stems(data: np.ndarray, starts: np.ndarray, lengths: range) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length, the hashes of the first bytes of all longer words (letters and digits), and which words these are."""
    letter = _LETTER.copy()
    letter[65:91] = letter[97:123]
    which, total = np.arange(len(starts)), np.zeros(len(starts), np.uint64)
    for length in range(lengths.stop):
        inside = starts + length < len(data)
        which, starts, total = which[inside], starts[inside], total[inside]
        byte = data[starts + length]
        goes_on = ~MARKS[byte]
        which, starts, total, byte = which[goes_on], starts[goes_on], total[goes_on], byte[goes_on]
        if length in lengths:
            yield mix(total + np.uint64(length)), which
        total = (total ^ letter[byte]) * np.uint64(_BASE)


def shingles(hashes: np.ndarray, ends: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and the offsets per text; a shorter text gives its whole word run."""
    counts = np.diff(ends)
    per_text = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out_ends = np.concatenate([[0], np.cumsum(per_text)])
    owner = np.repeat(np.arange(len(counts)), per_text)
    start = ends[owner] + np.arange(len(owner)) - out_ends[owner]
    length = np.minimum(counts, size)[owner]
    total = length.astype(np.uint64)
    padded = np.append(hashes, np.zeros(size, np.uint64))
    for i in range(size):
        part = mix(padded[start + i] + powers(_BASE, size)[i + 1])
        total += np.where(i < length, part, np.uint64(0))
    return mix(total), out_ends
