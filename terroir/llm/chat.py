"""Chat training examples: one for each assistant turn, with all turns before it as context."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A turn is ``<|role|>`` and its role, a line break, its text, and ``<|end|>`` with a line break.
ROLE, END = "<|role|>", "<|end|>\n"
# What a text may not say itself: the start of the template's own marks, and those of other common chat formats.
_CONTROL = r"(<(?=\||/?s>)|\[(?=/?INST\]))"
_ESCAPED = r"([<\[])\\(?=\||/?s>|/?INST\])"


def escape(text: Column) -> Column:
    r"""Break control strings with a backslash (``<|`` to ``<\|``, ``</s>`` to ``<\/s>``); backslashes are doubled."""
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), _CONTROL, r"$1\\")


def unescape(text: Column) -> Column:
    """The text that :func:`escape` was given."""
    return F.replace(F.regexp_replace(text, _ESCAPED, "$1"), F.lit("\\\\"), F.lit("\\"))


def training_examples(turns: DataFrame) -> DataFrame:
    """One row per assistant turn: ``conv_id``, ``example`` (from 1), ``formatted``, ``loss_start``, ``loss_end``.

    ``formatted`` holds every turn up to and with that reply; only the characters from ``loss_start`` up to
    ``loss_end``, the reply's text, are trained on.  Turns after the last reply, or a conversation without any,
    give one more example with an empty loss range, so nothing of a conversation is lost.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.  Turns are ordered by
    ``turn`` (nulls first), then role and text; repeated rows are turns of their own.  A null role or text is empty,
    and rows without a ``conv_id`` form one conversation.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    head = F.concat(F.lit(ROLE), escape(role), F.lit("\n"))
    row = F.struct("turn", role.alias("role"), text.alias("text"), head.alias("head"), escape(text).alias("body"))
    talks = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("turns"))
    last = F.size("turns") - 1
    place = F.posexplode("turns").alias("place", "now")
    rows = talks.select("conv_id", "turns", last.alias("last"), place).filter("now.role = 'assistant' or place = last")
    whole = F.transform(F.slice("turns", 1, F.col("place")), lambda t: F.concat(t["head"], t["body"], F.lit(END)))
    before = F.concat(F.array_join(whole, ""), F.col("now.head"))
    rows = rows.select("conv_id", "place", "now", before.alias("before"))
    start = F.length("before").cast("long")
    trained = F.when(F.col("now.role") == "assistant", F.length("now.body")).otherwise(0)
    return rows.select(
        "conv_id",
        F.col("place").cast("long").alias("last_turn"),
        F.concat("before", "now.body", F.lit(END)).alias("formatted"),
        start.alias("loss_start"),
        (start + trained).alias("loss_end"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted example as an array of structs (role, text)."""
    marked = F.filter(F.split(formatted, r"<\|role\|>"), lambda turn: turn != "")

    def turn(part: Column) -> Column:
        body = F.substr(part, F.lit(1), F.length(part) - len(END))
        end = F.instr(body, "\n")
        return F.struct(
            unescape(F.substr(body, F.lit(1), end - 1)).alias("role"), unescape(F.substr(body, end + 1)).alias("text")
        )

    return F.transform(marked, turn)


def conversation_digest(examples: DataFrame) -> DataFrame:
    """What the examples of each conversation say, read back from their formatted text.

    ``conv_id``, ``n_turns``, ``turns_sha256`` (of role, line break, text, line break for each turn), ``loss_chars`` and
    ``loss_sha256`` (of all text under the loss ranges, in order) and ``formatted_chars`` (of all examples).
    """
    loss = F.substr("formatted", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start"))
    read = examples.groupBy("conv_id").agg(
        F.max(F.struct("last_turn", "formatted"))["formatted"].alias("whole"),
        F.sort_array(F.collect_list(F.struct("last_turn", unescape(loss).alias("text")))).alias("losses"),
        F.sum(F.length("formatted")).alias("formatted_chars"),
    )
    read = read.withColumn("turns", read_turns(F.col("whole"))).withColumn("loss", F.array_join("losses.text", ""))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
        "formatted_chars",
    )
