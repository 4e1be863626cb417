r"""Conversations as training text, and back.

Each run of turns by one role is a block::

    <|im_start|>role\ntext<|im_part|>next text<|im_end|>\n

so adjacent turns of a role share one header and can still be told apart.
Inside roles and texts every ``<|`` is written ``<||`` (and a line break in a
role ``<|n``), so no text can pass for a marker and reading restores it exactly.
Everything is a Spark expression over the sorted array of a conversation's turns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, PART, END = "<|im_start|>", "<|im_part|>", "<|im_end|>\n"


def _replaced(text: Column, old: str, new: str) -> Column:
    return F.replace(text, F.lit(old), F.lit(new))


def _escaped(text: Column) -> Column:
    return _replaced(text, "<|", "<||")


def _restored(text: Column) -> Column:
    return _replaced(text, "<||", "<|")


def format_conversations(turns: DataFrame, loss_role: str = "assistant") -> DataFrame:
    """One row for each ``conv_id``: ``formatted`` text and its ``segments``.

    ``segments`` cut the text into pieces with a flag ``loss`` that is true for
    the texts of ``loss_role``; joined they are ``formatted``. Turns are ordered
    by ``turn``, equal ones by role and text, a NULL turn first; repeated rows are
    repeated turns. NULL roles and texts are empty. Other columns are ignored.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    collected = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def role_at(i: Column) -> Column:
        return F.get("turns", i)["role"]

    def pieces(this: Column, i: Column) -> Column:
        header = F.concat(F.lit(START), _replaced(_escaped(this["role"]), "\n", "<|n"), F.lit("\n"))
        opening = F.when(role_at(i - 1).eqNullSafe(this["role"]), F.lit(PART)).otherwise(header)
        closing = F.when(role_at(i + 1).eqNullSafe(this["role"]), F.lit("")).otherwise(F.lit(END))
        return F.array(*[F.struct(text.alias("text"), loss.alias("loss")) for text, loss in (
            (opening, F.lit(False)), (_escaped(this["text"]), this["role"] == loss_role), (closing, F.lit(False)))])

    return collected.select("conv_id", F.flatten(F.transform("turns", pieces)).alias("segments")).select(
        "conv_id", F.array_join("segments.text", "").alias("formatted"), "segments")


def parsed_turns(formatted: Column) -> Column:
    """The turns in a formatted text: an array of ``role`` and ``text``."""
    def turns(block: Column) -> Column:
        body = F.substr(block, F.lit(len(START) + 1))
        role = F.substring_index(body, "\n", 1)
        texts = F.split(F.substr(body, F.length(role) + 2), "<\\|im_part\\|>")
        return F.transform(texts, lambda text: F.struct(
            _restored(_replaced(role, "<|n", "\n")).alias("role"), _restored(text).alias("text")))

    blocks = F.filter(F.split(formatted, "<\\|im_end\\|>\n"), lambda block: block != "")
    return F.flatten(F.transform(blocks, turns))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and describe what reading the output gives back."""
    formatted = format_conversations(turns).select("*", parsed_turns(F.col("formatted")).alias("turns"))
    lines = F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")))
    learned = F.transform(F.filter("segments", lambda piece: piece["loss"]), lambda piece: _restored(piece["text"]))
    return formatted.withColumn("learned", F.array_join(learned, "")).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
