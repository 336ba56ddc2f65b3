"""Conversations as training text, with the parts that a model is trained on.

The template marks where a role's block starts, where its text starts, where
one turn ends and the next turn of the same role starts, and where the block
ends:

    <|role|>user<|text|>first turn<|next|>second turn<|end|>

Texts may hold anything, these marks and those of other templates included:
a backslash is put behind the opening bracket of each, and one more behind
those that have some, so taking one away restores the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROLE, TEXT, NEXT, END = "<|role|>", "<|text|>", "<|next|>", "<|end|>"
#: Control strings: bracket, backslashes put there before, the rest.
_PLAIN = r"([<\[])(\\*(?:\|\w+\|>|/?s>|/?INST\]|<SYS>>|</SYS>>))"
_ESCAPED = r"([<\[])\\(\\*(?:\|\w+\|>|/?s>|/?INST\]|<SYS>>|</SYS>>))"


def escape(text: Column) -> Column:
    """``text`` without anything that reads as a control string."""
    return F.regexp_replace(text, _PLAIN, r"$1\\$2")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, _ESCAPED, "$1$2")


def format_conversations(turns: DataFrame, trained_role: str = "assistant", conv_id: str = "conv_id",
                         turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row for each conversation: ``conv_id`` and its ``segments``.

    Segments are structs of ``text`` and ``loss``; their texts, one after the
    other, are the formatted conversation, and those with ``loss`` are the texts
    of ``trained_role``. Adjacent turns of a role share a block. Turns are
    ordered by number (null first), then role and text; repeated rows all stay.
    A null role or text is empty, a null ``conv_id`` is a conversation of its
    own, and other columns are left out.
    """
    rows = turns.select(F.col(conv_id).alias("conv_id"), F.struct(
        F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"),
        F.coalesce(text, F.lit("")).alias("text")).alias("turn"))
    sorted_ = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    opens = F.filter(F.sequence(F.lit(0), F.size("turns") - 1), lambda i: (i == 0) | (
        F.get("turns", i)["role"] != F.get("turns", i - 1)["role"]))
    blocks = F.transform("opens", lambda first, i: F.slice(
        "turns", first + 1, F.coalesce(F.get("opens", i + 1), F.size("turns")) - first))
    segment = lambda value, loss: F.struct(value.alias("text"), loss.alias("loss"))
    mark = lambda value: segment(value, F.lit(False))
    as_text = lambda one, i: F.array(
        mark(F.when(i == 0, F.concat(F.lit(ROLE), escape(one["role"]), F.lit(TEXT))).otherwise(F.lit(NEXT))),
        segment(escape(one["text"]), one["role"] == trained_role))
    segments = F.flatten(F.transform("blocks", lambda block: F.concat(
        F.flatten(F.transform(block, as_text)), F.array(mark(F.lit(END))))))
    return (sorted_.withColumn("opens", opens).withColumn("blocks", blocks)
            .select("conv_id", segments.alias("segments")))


def formatted_text(segments: Column) -> Column:
    """The whole formatted conversation."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def loss_text(segments: Column) -> Column:
    """Everything under the loss mask as it was before escaping, nothing between."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def parse_conversation(formatted: Column) -> Column:
    """The turns, as structs of ``role`` and ``text``, that a formatted conversation holds."""
    blocks = F.filter(F.split(formatted, r"<\|end\|>"), lambda b: b != "")
    return F.flatten(F.transform(blocks, lambda block: F.transform(
        F.split(F.substring_index(block, TEXT, -1), r"<\|next\|>"),
        lambda text: F.struct(unescape(F.substring_index(F.substring_index(block, TEXT, 1), ROLE, -1)).alias("role"),
                              unescape(text).alias("text")))))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """What formatted conversations hold, read back from them.

    Columns: ``conv_id``, ``n_turns``, ``turns_sha256`` (over role, line end,
    text, line end of each turn), ``loss_chars`` and ``loss_sha256`` (over all
    text under the loss mask), ``formatted_chars``.
    """
    read = (conversations.withColumn("formatted", formatted_text(F.col("segments")))
            .withColumn("loss", loss_text(F.col("segments")))
            .withColumn("turns", parse_conversation(F.col("formatted"))))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))
