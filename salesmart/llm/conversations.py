"""Conversations as training text in a chat template, and the turns read back from it.

A conversation is one string of blocks, one for each run of turns by the same role:

    <|im_start|>role
    text<|im_next|>text of the same role's next turn<|im_end|>

The string is kept in segments, each of which counts for the loss or doesn't, so a trainer
can encode them one by one. Control strings inside texts and roles are escaped: every `<|` gets
a second bar, after which no marker can be read into a text. All of this is Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, NEXT, END = "<|im_start|>", "<|im_next|>", "<|im_end|>\n"

# The role whose texts count for the loss.
TRAINED_ROLE = "assistant"

# A line break in a role, whose name ends with its line.
_ROLE_BREAK = "<|n|>"

_SEGMENTS = "array<struct<text:string,loss:boolean>>"


def _escaped(text: Column) -> Column:
    return F.replace(text, F.lit("<|"), F.lit("<||"))


def _unescaped(text: Column) -> Column:
    return F.replace(text, F.lit("<||"), F.lit("<|"))


def format_conversations(
    turns: DataFrame, id_column: str = "conv_id", turn: str = "turn", role: str = "role", column: str = "text",
    trained_role: str = TRAINED_ROLE,
) -> DataFrame:
    """For each conversation its id and `segments`, an array of (text, loss) that join to its training text.

    Turns are sorted by their number, nulls first, then by role and text. A null role or
    text is an empty one, repeated turns all stay, and turns without a conversation id form one
    conversation. `loss` is true for the texts of `trained_role` alone, never for markers.
    """
    of = lambda name: F.col(f"`{name}`")
    rows = turns.select(
        of(id_column), of(turn).alias("__turn"),
        F.coalesce(of(role), F.lit("")).alias("__role"), F.coalesce(of(column), F.lit("")).alias("__text"),
    )
    sorted_turns = F.sort_array(F.collect_list(F.struct("__turn", "__role", "__text")))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def add(done: Column, turn: Column) -> Column:
        opening = F.concat(F.lit(START), F.replace(_escaped(turn["__role"]), F.lit("\n"), F.lit(_ROLE_BREAK)), F.lit("\n"))
        marker = F.when(done["role"].isNull(), opening).when(done["role"] == turn["__role"], NEXT).otherwise(F.concat(F.lit(END), opening))
        text = segment(_escaped(turn["__text"]), turn["__role"] == trained_role)
        return F.struct(
            turn["__role"].alias("role"), F.concat(done["segments"], F.array(segment(marker, F.lit(False)), text)).alias("segments")
        )

    nothing = F.struct(F.lit(None).cast("string").alias("role"), F.array().cast(_SEGMENTS).alias("segments"))
    closed = lambda done: F.concat(done["segments"], F.array(segment(F.lit(END), F.lit(False))))
    return (
        rows.groupBy(of(id_column)).agg(sorted_turns.alias("__turns"))
        .select(of(id_column), F.aggregate("__turns", nothing, add, closed).alias("segments"))
    )


def training_text(segments: Column) -> Column:
    """The whole string of a conversation."""
    return F.array_join(segments["text"], "")


def loss_text(segments: Column) -> Column:
    """The texts that count for the loss, unescaped, with nothing between them."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: _unescaped(s["text"])), "")


def _split(text: Column, marker: str) -> Column:
    return F.split(text, rf"\Q{marker}\E", -1)


def read_turns(text: Column) -> Column:
    """The turns in a conversation's training text, as an array of (role, text)."""

    def turns(block: Column) -> Column:
        role = F.substring_index(block, "\n", 1)
        texts = _split(F.substr(block, F.length(role) + 2), NEXT)
        name = _unescaped(F.replace(F.substr(role, F.lit(len(START) + 1)), F.lit(_ROLE_BREAK), F.lit("\n")))
        return F.transform(texts, lambda t: F.struct(name.alias("role"), _unescaped(t).alias("text")))

    blocks = _split(text, END)
    return F.flatten(F.transform(F.slice(blocks, 1, F.size(blocks) - 1), turns))
