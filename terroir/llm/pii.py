"""Personal data in text: exact forms first, then identifiers found by the phrases around them."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terroir.llm import words
from terroir.llm.tables import saved, unused_name

#: Kinds of spans in the order in which spans with one start are listed; ``id`` are those that only their context shows.
KINDS = ("email", "ip", "card", "phone", "id")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A number can only begin where a run of digits does, and takes all its digits, so each text is read once.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# What may be an unseen identifier: a token of at least 6 characters with a digit, after up to two words on its line.
_TOKEN = re.compile(r"(?<![A-Za-z0-9_@.+-])(?=[A-Za-z_@.+-]*[0-9])[A-Za-z0-9_@.+-]{6,}+")


def passes_luhn(digits: str) -> bool:
    """Whether the card check digit is right: every second digit from the right counts double."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of all e-mail addresses, IPv4 addresses, card and phone numbers, in order."""
    found, free = [], 0
    if "@" in text:
        for match in _DOMAIN.finditer(text):
            start = match.start()
            while start > free and text[start - 1] in _LOCAL:
                start -= 1
            if start < match.start():
                free = match.end()
                found.append((start, 0, free))
    for match in _IP.finditer(text):
        parts = [part.lstrip("0") or "0" for part in match[0].split(".")]
        if all(len(part) <= 3 and int(part) <= 255 for part in parts):
            found.append((match.start(), 1, match.end()))
    for match in _CARD.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((match.start(), 2, match.end()))
    if "+" in text:
        for match in _PHONE.finditer(text):
            if 9 <= sum(map(str.isdigit, match[0])) <= 15:
                found.append((match.start(), 3, match.end()))
    return sorted(found)


def _context(text: str, start: int) -> str:
    """The two words before ``start`` on the same line, in lower case."""
    return " ".join(text[max(0, start - 60) : start].rpartition("\n")[2].lower().split()[-2:])


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.struct([("start", pa.int64()), ("kind", pa.int64()), ("end", pa.int64())])
    token = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("context", pa.string()), ("token", pa.string()), ("seed", pa.bool_())])
    for batch in words.blocks(batches):
        spans, tokens = [], []
        for text in batch.column(1).to_pylist():
            text = text or ""
            base = base_spans(text)
            spans.append([dict(zip(("start", "kind", "end"), s)) for s in base])
            own = [dict(start=start, end=end, context=_context(text, start), token=text[start:end].lower(), seed=True) for start, _, end in base]
            taken = iter([*base, (len(text) + 1, 0, 0)])
            following = next(taken)
            for match in _TOKEN.finditer(text):
                while following[2] and following[2] <= match.start():
                    following = next(taken)
                if following[0] >= match.end():
                    own.append(dict(start=match.start(), end=match.end(), context=_context(text, match.start()), token=match[0].lower(), seed=False))
            own = [mention for mention in own if mention["context"]]
            tokens.append(own)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(spans, pa.list_(kind)), pa.array(tokens, pa.list_(token))], ["doc_id", "base", "tokens"]
        )


def pattern_scores(mentions: DataFrame, rounds: int = 2, least_uses: int = 5, confidence: float = 0.8) -> DataFrame:
    """``context`` of the patterns that mark identifiers, from ``mentions(context, token, seed)``.

    Patterns and tokens form a graph.  A known entity has score 1 and every other token 0 at first.  In each round a
    pattern scores the mean of its distinct tokens, and a token that is no entity takes the best score among the
    patterns it stands in, so what good patterns share lifts further patterns.  Kept are patterns with at least
    ``least_uses`` distinct tokens and a score of ``confidence``.
    """
    edges = mentions.groupBy("context", "token").agg(F.max("seed").cast("double").alias("known"))
    edges = saved(edges.withColumn("score", F.col("known")), "mentions")
    patterns = None
    for turn in range(rounds):
        patterns = edges.groupBy("context").agg(F.avg("score").alias("pattern"), F.count("*").alias("uses"))
        patterns = patterns.filter(F.col("uses") >= least_uses)
        if turn < rounds - 1:
            best = edges.join(patterns, "context").groupBy("token").agg(F.max("pattern").alias("best"))
            lifted = F.greatest("known", F.coalesce("best", F.lit(0.0)))
            edges = edges.drop("score").join(best, "token", "left").withColumn("score", lifted).drop("best")
            edges = saved(edges, "mentions")
    return patterns.filter(F.col("pattern") >= confidence).select("context")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``base`` and ``spans``: arrays of (start, kind, end) in code points, ``end`` exclusive, in order.

    ``base`` are the e-mail addresses, IPv4 addresses, card numbers that pass their check digit and phone numbers of
    the whole text (``kind`` is the place in ``KINDS``).  ``spans`` adds tokens with digits that stand in a context in
    which mostly known personal data stands, anywhere in ``docs``; these never overlap a base span.  A null or empty
    text has no spans.  ``docs`` needs ``doc_id`` and ``text``; a ``doc_id`` may repeat, or be null.
    """
    found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _scan,
        "doc_id long, base array<struct<start: long, kind: long, end: long>>, "
        "tokens array<struct<start: long, end: long, context: string, token: string, seed: boolean>>",
    )
    found = saved(found.withColumn("row", F.monotonically_increasing_id()), "spans")
    tokens = found.select("row", F.explode("tokens").alias("t")).select("row", "t.*")
    unseen = tokens.filter("not seed").join(pattern_scores(tokens), "context", "left_semi")
    more = F.struct("start", F.lit(KINDS.index("id")).cast("long").alias("kind"), "end")
    added = unseen.groupBy("row").agg(F.collect_list(more).alias("added"))
    both = F.sort_array(F.concat("base", F.coalesce("added", F.array().cast("array<struct<start: long, kind: long, end: long>>"))))
    return found.join(added, "row", "left").select("doc_id", "base", both.alias("spans"))


def spans_text(spans: str) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def count_of(spans: str, kind: str) -> Column:
    """How many of the spans are of one kind."""
    number = KINDS.index(kind)
    return F.size(F.filter(spans, lambda span: span["kind"] == number)).cast("long")


def mask(docs: DataFrame) -> DataFrame:
    """``docs`` with every span of personal data in ``text`` replaced by its kind in brackets, such as ``[email]``.

    Overlapping spans become one mark, of the kind that starts first.  All other columns and rows stay as they are,
    and a null text stays null.
    """
    key, spans = F.xxhash64("text", F.length("text")), unused_name(docs, "_spans")
    name = unused_name(docs, "_key")
    texts = docs.select(key.alias("doc_id"), "text")
    found = find_personal_data(texts).filter(F.size("spans") > 0).groupBy("doc_id").agg(F.min("spans").alias(spans))
    names = F.array(*[F.lit(f"[{kind}]") for kind in KINDS])

    def step(state: Column, span: Column) -> Column:
        between = F.substr("text", state["at"] + 1, span["start"] - state["at"])
        marked = F.concat(state["done"], between, names[span["kind"]])
        done = F.when(span["start"] >= state["at"], marked).otherwise(state["done"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), done.alias("done"))

    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("done"))
    rest = F.length("text").cast("long")
    masked = F.aggregate(spans, start, step, lambda s: F.concat(s["done"], F.substr("text", s["at"] + 1, rest)))
    joined = docs.withColumn(name, key).join(found.withColumnRenamed("doc_id", name), name, "left")
    return joined.withColumn("text", F.coalesce(masked, "text")).select(*docs.columns)
