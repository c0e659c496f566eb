"""Rendering canonical turns as training text with a loss mask, and reading both back.

A turn is `<|im_start|>`, its role, a line feed, its text, `<|im_end|>` and a line feed. No text can forge a
marker: `<|` gets a backslash between its characters, and so does every such pair that already has some, which
makes the step reversible and leaves all other text as it is. Only built-in functions are used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_remove,
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    repeat,
    split,
    struct,
    substr,
    substring_index,
    transform,
    url_decode,
    url_encode,
    when,
    zip_with,
)

from tillhouse.functions.once import prevent_inlining
from tillhouse.llm.frames import text_or_empty

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

_BLOCK_PATTERN = "(?s).{1,4096}"


def format_turns(
    conversations: DataFrame, trained_roles: Sequence[str] = ("assistant",)
) -> DataFrame:
    """Set `formatted` and `loss_mask` from the column `turns`; all other columns stay.

    The mask has a character for each code point of the text: 1 within the texts of `trained_roles`, else 0.
    Null turns give nulls, no turns give empty strings, and a null role or text is an empty one.
    """

    def head(turn: Column) -> Column:
        return concat(lit(TURN_START), url_encode(text_or_empty(turn.role)), lit("\n"))

    def body(turn: Column) -> Column:
        return escape_special_tokens(text_or_empty(turn.text))

    def rendered(turn: Column) -> Column:
        return concat(head(turn), body(turn), lit(TURN_END))

    def mask(turn: Column) -> Column:
        flag = when(turn.role.isin(*trained_roles), "1").otherwise("0")
        before = repeat(lit("0"), length(head(turn)))
        within = repeat(flag, length(body(turn)))
        return concat(before, within, lit("0" * len(TURN_END)))

    text, loss_mask = (
        prevent_inlining(array_join(transform("turns", part), ""))
        for part in (rendered, mask)
    )
    return conversations.withColumn("formatted", text).withColumn(
        "loss_mask", loss_mask
    )


def escape_special_tokens(text: Column) -> Column:
    return regexp_replace(text, r"<(\\*\|)", r"<\\$1")


def unescaped(text: Column) -> Column:
    return regexp_replace(text, r"<\\(\\*\|)", "<$1")


def parse_turns(formatted: Column) -> Column:
    """The turns that a formatted text was made of."""

    def turn(part: Column) -> Column:
        role = substring_index(part, "\n", 1)
        text = substr(substring_index(part, TURN_END, 1), length(role) + 2)
        return struct(url_decode(role).alias("role"), unescaped(text).alias("text"))

    return transform(array_remove(split(formatted, rf"\Q{TURN_START}\E"), ""), turn)


def extract_loss_text(formatted: Column, loss_mask: Column) -> Column:
    """All that the loss is taken on, unescaped and with nothing in between.

    Text and mask are walked in blocks, since finding a code point takes as long as the text before it. An end
    marker stands in for what is masked out, so that each text is unescaped on its own.
    """

    def in_block(text: Column, mask: Column) -> Column:
        def state(at: Column, kept: Column) -> Column:
            return struct(at.alias("at"), kept.alias("kept"))

        def walk(last: Column, run: Column) -> Column:
            piece = when(
                run.startswith("1"), substr(text, last.at, length(run))
            ).otherwise(TURN_END)
            return state(last.at + length(run), concat(last.kept, piece))

        return aggregate(
            regexp_extract_all(mask, lit("0+|1+"), 0), state(lit(1), lit("")), walk
        ).kept

    blocks = (
        regexp_extract_all(column, lit(_BLOCK_PATTERN), 0)
        for column in (formatted, loss_mask)
    )
    texts = split(array_join(zip_with(*blocks, in_block), ""), rf"\Q{TURN_END}\E")
    return array_join(transform(texts, unescaped), "")
