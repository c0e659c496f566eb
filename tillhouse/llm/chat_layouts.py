"""Converting chat records of many layouts into canonical turns. Only built-in functions are used.

A record's fingerprint is the hash of its nested field paths, such as `messages[].role`. Each declared layout
claims the fingerprints that its fields can give, so one lookup per record selects its mapping. Paths that no
layout mentions are left out of the hash, so ids and other metadata make no difference.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    create_map,
    flatten,
    floor,
    lit,
    map_entries,
    nullif,
    sort_array,
    struct,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from tillhouse.functions.once import prevent_inlining
from tillhouse.llm.frames import text_or_empty

# What common data sets call the canonical roles.
ROLE_ALIASES = {
    "human": "user",
    "prompter": "user",
    "gpt": "assistant",
    "bot": "assistant",
    "model": "assistant",
}


@dataclass(frozen=True)
class Turn:
    """A turn of a fixed role from the text at `path`; the text at `addendum`, if any, follows a blank line."""

    role: str
    path: str
    addendum: str | None = None
    optional: bool = False

    def path_sets(self) -> list[set[str]]:
        return [
            {self.path},
            *[{self.path, self.addendum}] * bool(self.addendum),
            *[set()] * self.optional,
        ]

    def turns(self, record: Column) -> Column:
        text = _extract_text(record, self.path)
        if self.addendum:
            text = concat_ws(
                "\n\n", text, nullif(_extract_text(record, self.addendum), lit(""))
            )
        return F.filter(
            array(_turn_struct(lit(self.role), text)),
            lambda turn: (turn.text != "") | (not self.optional),
        )


@dataclass(frozen=True)
class TurnList:
    """A turn for each element of the list at `path`. A `text` path through a list joins that list's parts."""

    path: str
    role: str
    text: str

    def path_sets(self) -> list[set[str]]:
        return [{f"{self.path}[].{self.role}", f"{self.path}[].{self.text}"}]

    def turns(self, record: Column) -> Column:
        aliases = create_map(
            *(lit(name) for pair in ROLE_ALIASES.items() for name in pair)
        )

        def turn(element: Column) -> Column:
            role = _extract_text(element, self.role)
            return _turn_struct(
                coalesce(aliases[role], role), _extract_text(element, self.text)
            )

        return transform(
            try_variant_get(record, f"$.{self.path}", "array<variant>"), turn
        )


@dataclass(frozen=True)
class ChatLayout:
    """A declarative mapping: the turns of its parts, one part after the other."""

    name: str
    parts: tuple[Turn | TurnList, ...]

    def path_sets(self) -> list[set[str]]:
        return [
            set().union(*choice)
            for choice in product(*(part.path_sets() for part in self.parts))
        ]

    def fingerprints(self) -> list[Column]:
        return [_schema_fingerprint(lit(list(paths))) for paths in self.path_sets()]

    def turns(self, record: Column) -> Column:
        return concat(*(part.turns(record) for part in self.parts))


_SYSTEM_TURN = Turn("system", "system", optional=True)

LAYOUTS = (
    ChatLayout("messages", (_SYSTEM_TURN, TurnList("messages", "role", "content"))),
    ChatLayout(
        "message_parts", (_SYSTEM_TURN, TurnList("messages", "role", "content[].text"))
    ),
    ChatLayout("speakers", (_SYSTEM_TURN, TurnList("conversations", "from", "value"))),
    ChatLayout(
        "instruction",
        (
            _SYSTEM_TURN,
            Turn("user", "instruction", "input"),
            Turn("assistant", "output"),
        ),
    ),
    ChatLayout(
        "instruction_context",
        (
            _SYSTEM_TURN,
            Turn("user", "instruction", "context"),
            Turn("assistant", "response"),
        ),
    ),
    ChatLayout(
        "prompt_completion",
        (_SYSTEM_TURN, Turn("user", "prompt"), Turn("assistant", "completion")),
    ),
    ChatLayout(
        "prompt_response",
        (_SYSTEM_TURN, Turn("user", "prompt"), Turn("assistant", "response")),
    ),
    ChatLayout(
        "question_answer",
        (_SYSTEM_TURN, Turn("user", "question"), Turn("assistant", "answer")),
    ),
)


def normalize_turns(
    records: DataFrame, layouts: Sequence[ChatLayout] = LAYOUTS
) -> DataFrame:
    """Replace each row's JSON `record` by its `fingerprint`, the name of its `layout` and its `turns`.

    A null role or text is an empty one. A record that is null, is no JSON or fits no layout keeps its row with
    a null layout and null turns; if two layouts fit, the first wins. Repeated rows and all other columns stay,
    except those of the three new names. A typed table's record is `to_json(struct("*"))`.
    """
    known = sorted(
        {path for layout in layouts for paths in layout.path_sets() for path in paths}
    )
    depth = max(1 + path.count(".") + path.count("[]") for path in known)
    record = col("record")
    paths = array_intersect(
        _field_paths(record, lit(None).cast("string"), depth), lit(known)
    )
    names = [
        when(col("fingerprint").isin(layout.fingerprints()), layout.name)
        for layout in layouts
    ]
    turns = [
        when(col("layout") == layout.name, layout.turns(record)) for layout in layouts
    ]
    return (
        records.withColumn("record", prevent_inlining(try_parse_json(record)))
        .withColumn("fingerprint", prevent_inlining(_schema_fingerprint(paths)))
        .withColumn("layout", coalesce(*names))
        .withColumn("turns", prevent_inlining(coalesce(*turns)))
        .drop("record")
    )


def aggregate_messages(rows: DataFrame, turns_per_part: int = 256) -> DataFrame:
    """From rows of `conv_id`, `turn`, `role` and `text`: a JSON `record` of messages per conversation and `part`.

    A part spans `turns_per_part` turn numbers, so a conversation of any length is shared between tasks. Its
    formatted parts, joined in order with a null part last, are the formatted conversation. Turns without a number
    come last, ties are ordered by role and text, and a repeated row is a repeated turn. A null role or text is
    an empty one, and the rows with a null id are one conversation.
    """
    message = struct(
        text_or_empty("role").alias("role"), text_or_empty().alias("content")
    ).alias("message")
    messages = sort_array(collect_list(struct("turn", message))).message.alias(
        "messages"
    )
    parts = rows.groupBy("conv_id", floor(col("turn") / turns_per_part).alias("part"))
    return parts.agg(to_json(struct(messages)).alias("record"))


def _schema_fingerprint(paths: Column) -> Column:
    return xxhash64(sort_array(paths))


def _field_paths(value: Column, path: Column, depth: int) -> Column:
    """The paths of a JSON value's leaves, down to `depth` objects and lists."""
    if depth == 0:
        return array(path)

    def child(path: Column, value: Column) -> Column:
        return struct(path.alias("path"), value.alias("value"))

    fields = map_entries(value.try_cast("map<string, variant>"))
    children = coalesce(
        transform(
            fields, lambda field: child(concat_ws(".", path, field.key), field.value)
        ),
        transform(
            value.try_cast("array<variant>"),
            lambda element: child(concat(path, lit("[]")), element),
        ),
    )
    below = transform(
        children, lambda inner: _field_paths(inner.value, inner.path, depth - 1)
    )
    return coalesce(array_distinct(flatten(below)), array(path))


def _extract_text(value: Column, path: str) -> Column:
    outer, through_list, inner = path.partition("[].")
    if through_list:
        parts = try_variant_get(value, f"$.{outer}", "array<variant>")
        return concat_ws("", transform(parts, lambda part: _extract_text(part, inner)))
    return coalesce(try_variant_get(value, f"$.{path}", "string"), lit(""))


def _turn_struct(role: Column, text: Column) -> Column:
    return struct(role.alias("role"), text.alias("text"))
