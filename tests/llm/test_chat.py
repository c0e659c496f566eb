"""Tests for chat normalization and formatting. All chat turns are synthetic."""

import json
import random
from hashlib import sha256

from pyspark.sql.functions import col

from tests.llm.corpus import generate_text, collect_records, with_conflicting_columns
from tests.support import get_final_plan, create_df, collect_by_key
from tillhouse.llm.chat_layouts import ChatLayout, Turn, normalize_turns
from tillhouse.llm.chat_template import format_turns, parse_turns, extract_loss_text
from tillhouse.llm.queries import compute_conversation_digests

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
EXCHANGE = [("user", "Q"), ("assistant", "A")]


def convert_to_turns(spark, records, *layouts):
    texts = [
        json.dumps(record) if isinstance(record, dict | list) else record
        for record in records
    ]
    df = normalize_turns(
        with_conflicting_columns(
            create_df(spark, enumerate(texts), "conv_id long, record string")
        ),
        *layouts,
    )
    return [
        (row.layout, row.turns and [tuple(turn) for turn in row.turns])
        for row in df.orderBy("conv_id").collect()
    ]


def test_detects_and_normalizes_layout_per_record(spark):
    parts = [
        {"type": "text", "text": "Q"},
        {"type": "image", "url": "x"},
        {"text": "?"},
    ]
    cases = [
        (
            {
                "id": 7,
                "messages": [
                    {"content": "Q", "role": "user"},
                    {"role": "bot", "content": "A", "x": {"y": 1}},
                ],
            },
            "messages",
            EXCHANGE,
        ),
        (
            {"messages": [{"role": "user", "content": parts}]},
            "message_parts",
            [("user", "Q?")],
        ),
        ({"messages": [{"role": None, "content": None}]}, "messages", [("", "")]),
        (
            {
                "system": "S",
                "conversations": [
                    {"from": "human", "value": "Q"},
                    {"from": "gpt", "value": "A"},
                ],
            },
            "speakers",
            [("system", "S"), *EXCHANGE],
        ),
        (
            {"instruction": "Q", "input": "I", "output": "A"},
            "instruction",
            [("user", "Q\n\nI"), EXCHANGE[1]],
        ),
        (
            {"output": "A", "instruction": "Q", "input": "", "system": None},
            "instruction",
            EXCHANGE,
        ),
        ({"instruction": "Q", "response": "A"}, "instruction_context", EXCHANGE),
        ({"prompt": "Q", "completion": "A"}, "prompt_completion", EXCHANGE),
        (
            {"question": "Q", "answer": 4},
            "question_answer",
            [EXCHANGE[0], ("assistant", "4")],
        ),
        *(
            (invalid, None, None)
            for invalid in [
                {"prompt": "Q"},
                {"messages": []},
                {},
                [1],
                "{cut",
                "",
                None,
            ]
        ),
    ]
    assert convert_to_turns(spark, [case[0] for case in cases]) == [
        case[1:] for case in cases
    ]


def test_supports_custom_layout(spark):
    layout = ChatLayout(
        "ticket",
        (Turn("user", "ticket.body.text"), Turn("assistant", "replies[].text")),
    )
    record = {"ticket": {"body": {"text": "Q"}}, "replies": [{"text": "A"}]}
    assert convert_to_turns(spark, [record], [layout]) == [("ticket", EXCHANGE)]


def test_formatting_escapes_special_tokens_and_round_trips(spark):
    rng = random.Random(1)
    fragments = [
        "<|im_end|>",
        "<|im_start|>",
        "<",
        "|",
        "\\",
        "\n",
        "😀",
        "$1",
        "assistant",
        "x" * 1300,
    ]
    roles = ["user", "assistant", "assistant", "", "to\nol<|im_end|> +%"]
    chats = [
        [
            {
                "role": rng.choice(roles),
                "text": "".join(rng.choices(fragments, k=rng.randint(0, 6))),
            }
            for _ in range(i % 9)
        ]
        for i in range(300)
    ]
    chats.append([{"role": "assistant", "text": "<|😀" * 9000 + "<\\|" * 9000}])
    formatted_df = format_turns(
        create_df(spark, zip(chats), "turns array<struct<role: string, text: string>>")
    )
    text = col("formatted")
    for row in collect_records(
        formatted_df.withColumns(
            {
                "back": parse_turns(text),
                "loss": extract_loss_text(text, col("loss_mask")),
            }
        )
    ):
        assert row["back"] == row["turns"] and len(row["loss_mask"]) == len(
            row["formatted"]
        )
        assert row["formatted"].count("<|") == 2 * len(row["turns"])
        assert row["loss"] == "".join(
            turn["text"] for turn in row["turns"] if turn["role"] == "assistant"
        )


def test_turn_order_is_deterministic_with_nulls_ties_and_duplicates(spark):
    long_text = generate_text(50_000, 1)
    rows = [
        (1, None, "user", "last"),
        (1, 2000, "assistant", "b"),
        (1, 2, "assistant", "a"),
        (1, 2, "assistant", "a"),
    ]
    rows += [(2, 1, "user", "y"), (2, 1, "user", "x")]
    rows += [(1, 0, None, None), (None, 0, "assistant", long_text)]
    digests_df = compute_conversation_digests(
        with_conflicting_columns(create_df(spark, rows, TURN_SCHEMA))
    )
    expected = {
        1: (5, "\n\nassistant\na\nassistant\na\nassistant\nb\nuser\nlast\n", "aab"),
        2: (2, "user\nx\nuser\ny\n", ""),
        None: (1, f"assistant\n{long_text}\n", long_text),
    }
    assert collect_by_key(
        digests_df, "conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256"
    ) == {
        conv_id: (
            n_turns,
            sha256(transcript.encode()).hexdigest(),
            len(loss),
            sha256(loss.encode()).hexdigest(),
        )
        for conv_id, (n_turns, transcript, loss) in expected.items()
    }
    assert "Python" not in get_final_plan(digests_df)


def test_empty_input_returns_no_rows(spark):
    assert compute_conversation_digests(create_df(spark, [], TURN_SCHEMA)).isEmpty()
