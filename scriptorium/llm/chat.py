"""Conversation rows to training text with a loss mask, and back.

Template: each run of turns by one role is a block

    <|im_start|>role\\ntext<|im_sep|>text<|im_end|>\\n

where ``<|im_sep|>`` parts merged turns of the same role.  Control strings
inside roles and texts are escaped: every ``<``, backslashes, ``|`` gets one
more backslash, so ``<|`` never occurs outside the template and reading back
removes exactly one.  Loss is taken on the texts of assistant turns.

Turns are ordered by (turn, role, text), null turns last; repeated rows stay
as turns of their own.  Null roles and texts count as empty.  Rows with a
null conversation id form one conversation.  A conversation is one output
row, so its text is bounded by the size of a row (2 GB).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scriptorium.llm.columns import let

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>\n"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _segments(turns: Column) -> Column:
    """Each turn's text between the marks that its neighbours' roles call for."""
    def render(t: Column, i: Column) -> Column:
        opens = ~F.coalesce(F.get(turns, i - 1)["role"] == t["role"], F.lit(False))
        closes = ~F.coalesce(F.get(turns, i + 1)["role"] == t["role"], F.lit(False))
        before = F.when(opens, F.concat(F.lit(START), t["role"], F.lit("\n"))).otherwise(F.lit(SEPARATOR))
        return F.array(
            F.struct(before.alias("text"), F.lit(False).alias("loss")),
            F.struct(t["text"].alias("text"), (t["role"] == LEARNED_ROLE).alias("loss")),
            F.struct(F.when(closes, F.lit(END)).otherwise(F.lit("")).alias("text"), F.lit(False).alias("loss")))
    return F.flatten(F.transform(turns, render))


def format_conversations(rows: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, ``segments`` (text, loss) and ``formatted``.

    ``formatted`` is the segments' texts joined; ``loss`` says which of them
    the training loss covers.  ``rows`` has conv_id, turn, role and text.
    """
    turn = F.struct(F.col("turn").isNull().alias("last"), F.col("turn").alias("turn"),
                    escape(F.col("role")).alias("role"), escape(F.col("text")).alias("text"))
    return (rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
            .select("conv_id", let(F.col("turns"), _segments).alias("segments"))
            .select("conv_id", "segments", F.array_join(F.col("segments.text"), "").alias("formatted")))


def read_turns(formatted: Column) -> Column:
    """The turns, as (role, text) in order, that a formatted conversation holds."""
    def block_turns(block: Column) -> Column:
        role = F.substring_index(block, "\n", 1)
        texts = F.split(F.substring(block, F.char_length(role) + 2, F.char_length(block)), r"<\|im_sep\|>")
        return F.transform(texts, lambda t: F.struct(unescape(role).alias("role"), unescape(t).alias("text")))
    blocks = F.slice(F.split(formatted, r"<\|im_start\|>"), 2, F.greatest(
        F.size(F.split(formatted, r"<\|im_start\|>")) - 1, F.lit(0)))
    return F.flatten(F.transform(blocks, lambda b: block_turns(F.regexp_replace(b, r"<\|im_end\|>\n$", ""))))


def learned_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped and joined."""
    covered = F.filter(segments, lambda s: s["loss"])
    return F.array_join(F.transform(covered, lambda s: unescape(s["text"])), "")


def digest_formatted(formatted: DataFrame) -> DataFrame:
    """Counts and digests of formatted conversations, read back from their output."""
    read = formatted.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
                            learned_text(F.col("segments")).alias("learned"))
    lines = F.transform(F.col("turns"), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"),
        F.sha2(F.col("learned"), 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))
