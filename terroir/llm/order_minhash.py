"""Order MinHash fingerprints: likeness under edits, for which the order of a text matters, not just its words."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Bits that hold a place in the text; the other 40 bits of a key hold a hash.
_PLACE = 24
_LOW = (1 << _PLACE) - 1


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _keyed(value: Column, place: Column) -> Column:
    return F.shiftleft(value, _PLACE).bitwiseOR(place)


def _hash_of(key: Column) -> Column:
    return F.shiftright(key, _PLACE)


def _place_of(key: Column) -> Column:
    return key.bitwiseAND(F.lit(_LOW))


def _like_last(keys: Column, key: Column, i: Column, low_bits: int) -> Column:
    """Whether a key agrees with the one before it in all but its low bits; null for the first."""
    return F.shiftrightunsigned(F.get(keys, i - 1).bitwiseXOR(key), low_bits) == 0


def _numbered(keys: Column) -> Column:
    """Sorted keys, of which each that equals the one before is hashed anew with its number among its equals."""

    def repeats(key: Column, i: Column) -> Column:
        return _like_last(keys, key, i, _PLACE)

    def renumbered(again: Column) -> Column:
        begins = F.transform(again, lambda key, j: F.when(_like_last(again, key, j, _PLACE), None).otherwise(j))

        def run(starts: Column) -> Column:
            def one(first: Column, n: Column) -> Column:
                last = F.coalesce(F.get(starts, n + 1), F.size(again)) - 1
                number = lambda j: _keyed(F.xxhash64(_hash_of(again[j]), j - first + 1), _place_of(again[j]))
                return F.transform(F.sequence(first, last), number)

            return F.flatten(F.transform(starts, one))

        single = F.filter(keys, lambda key, i: F.coalesce(~repeats(key, i), F.lit(True)))
        joined = F.sort_array(F.concat(single, _let(F.array_compact(begins), run)))
        return F.when(F.size(again) == 0, keys).otherwise(joined)

    return _let(F.filter(keys, repeats), renumbered)


def fingerprint(text: Column, kmer_words: int = 2) -> Column:
    """The fingerprint of a whole text, as a string of up to 64 parts of six hex digits.

    The text is taken as its runs of ``kmer_words`` words (shorter at its end), each with its number among equal
    runs.  A hash deals them into 64 bins; in every bin the two with the least hashes are taken in the order in
    which they stand in the text, and their hashes make one part.  A word that moves, goes or comes changes the
    bins it wins, and so does a change of order.  Equal texts have equal fingerprints; a null, empty or blank
    text has the empty one.  Beyond 16 million words, places in the text repeat.
    """

    def kmers(words: Column) -> Column:
        run = lambda i: [F.get(words, i + n) for n in range(1, kmer_words)]
        return F.sort_array(F.transform(words, lambda word, i: _keyed(F.xxhash64(word, *run(i)), i.cast("long"))))

    def parts(keys: Column) -> Column:
        def part(key: Column, i: Column) -> Column:
            after = F.get(keys, i + 1)
            pair = F.when(_like_last(keys, after, i + 1, 58), after)
            first, second = _hash_of(key), _hash_of(pair)
            in_order = F.when(_place_of(pair) < _place_of(key), F.xxhash64(second, first)).otherwise(F.xxhash64(first, second))
            both = F.shiftleft(F.shiftrightunsigned(key, 58), 16).bitwiseOR(F.shiftrightunsigned(in_order, 48))
            return F.when(_like_last(keys, key, i, 58), None).otherwise(F.lpad(F.hex(both), 6, "0"))

        return F.array_join(F.transform(keys, part), "")

    words = F.array_remove(F.split(F.coalesce(text, F.lit("")), r"\s+"), "")
    return _let(_let(_let(words, kmers), _numbered), parts)


def likeness(a: Column, b: Column) -> Column:
    """How alike two fingerprints are, from 0 to 1: the root of the share of bins with equal parts.

    A part agrees when both of its runs do, so the root is on the scale of single runs.  Two empty fingerprints are alike.
    """
    slots = lambda f: F.filter(F.split(f, "(?<=\\G.{6})"), lambda part: part != "")

    def share(pair: Column) -> Column:
        bins = lambda parts: F.transform(parts, lambda part: F.left(part, F.lit(2)))
        every = F.size(F.array_union(bins(pair["a"]), bins(pair["b"])))
        same = F.size(F.array_intersect(pair["a"], pair["b"]))
        return F.when(every == 0, 1.0).otherwise(F.sqrt(same / every))

    return _let(F.struct(slots(a).alias("a"), slots(b).alias("b")), share)
