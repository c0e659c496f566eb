import random
import textwrap
from collections import Counter
from functools import partial
from itertools import combinations, pairwise

import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_final_plan, collect_by_key, values
from tillhouse.llm.license_templates import TEMPLATES
from tillhouse.llm.licenses import scan_licenses


def dice(left, right):
    left, right = (set(pairwise(text.split())) for text in (left, right))
    return 2 * len(left & right) / (len(left) + len(right))


def test_detects_embedded_notices_headers_and_full_license_texts(spark):
    filler = generate_text(300, 1)
    commented_license = "\n".join(
        f" * {line}"
        for line in TEMPLATES["BSD-3-Clause"][0]
        .replace("the copyright holder", "Acme")
        .split("\n")
    )
    expected = {
        f"{filler}\nReleased under the MIT License.": ["MIT"],
        f"{filler}. RELEASED under the ISC licence! {filler}": ["ISC"],
        f"Licensed under CC BY-NC 4.0.\n{filler}\nAll rights reserved.": [
            "CC-BY-NC-4.0",
            "LicenseRef-All-Rights-Reserved",
        ],
        "This work is licensed under the GNU General Public License, version 2.": [
            "GPL-2.0"
        ],
        f"/* Copyright 2020 Acme\n *\n{commented_license}\n */\n{filler}": [
            "BSD-3-Clause"
        ],
        f"{generate_text(30_000, 2)}\n\n{TEMPLATES['Apache-2.0'][0]}": ["Apache-2.0"],
        f"She lost her driving license under the bridge at MIT. {filler}": [],
    }
    result_df = scan_licenses(create_documents_df(spark, enumerate(expected)))
    assert {row.doc_id: row.licenses for row in result_df.collect()} == dict(
        enumerate(expected.values())
    )
    assert "Exchange" not in get_final_plan(result_df)


def test_detects_wrapped_licenses_in_long_text_without_blank_lines(spark):
    wrap = partial(textwrap.fill, break_long_words=False)
    prefix, suffix = (wrap(generate_text(400, seed), 70) for seed in (1, 2))
    names = [
        "MIT",
        "ISC",
        "BSD-2-Clause",
        "BSD-3-Clause",
        "Apache-2.0",
        "GPL-2.0",
        "GPL-3.0",
        "LGPL-3.0",
    ]
    cases = {
        wrap(TEMPLATES[name][0], width): [name] for name in names for width in (30, 72)
    }
    cases["\n".join(wrap(TEMPLATES[name][0], 40) for name in names[5::2])] = names[5::2]
    result_df = scan_licenses(
        create_documents_df(
            spark, enumerate(f"{prefix}\n{text}\n{suffix}" for text in cases)
        )
    )
    assert {row.doc_id: (row.licenses, row.dice) for row in result_df.collect()} == {
        doc_id: (licenses, 1.0) for doc_id, licenses in enumerate(cases.values())
    }


def test_detects_multi_paragraph_and_repeated_licenses(spark):
    spaced_text = "\n\n".join(
        [
            generate_text(400, 1),
            *textwrap.wrap(TEMPLATES["MIT"][0], 40),
            generate_text(400, 2),
        ]
    )
    result_df = scan_licenses(
        create_documents_df(
            spark, enumerate([spaced_text, "All rights reserved.\n" * 2000])
        )
    )
    assert collect_by_key(result_df, "doc_id", "license", "dice") == {
        0: ("MIT", 1.0),
        1: ("LicenseRef-All-Rights-Reserved", 1.0),
    }


def test_best_score_matches_brute_force_over_all_line_spans(spark):
    rng = random.Random(2)
    template = " ".join(rng.choices("abcde", k=12))
    texts = [
        [" ".join(rng.choices("abcde", k=rng.randint(1, 4))) for _ in range(15)]
        for _ in range(200)
    ]
    scores = [
        max(dice(" ".join(lines[i:j]), template) for i, j in combinations(range(16), 2))
        for lines in texts
    ]
    result_df = scan_licenses(
        create_documents_df(spark, enumerate(map("\n".join, texts))),
        {"L": [template]},
        0.6,
    )
    assert collect_by_key(result_df, "doc_id", "dice") == {
        doc_id: score if score >= 0.6 else None for doc_id, score in enumerate(scores)
    }


@pytest.mark.parametrize("min_dice", [0.5, 0.8, 1.0])
def test_pruning_has_no_false_negatives(spark, min_dice):
    rng = random.Random(1)
    texts = [" ".join(rng.choices("abcd", k=rng.randint(2, 14))) for _ in range(400)]
    templates = {f"L{i:02}": [text] for i, text in enumerate(texts[:20])}
    best_matches = [
        min((-dice(text, template), name) for name, (template,) in templates.items())
        for text in texts
    ]
    expected = [
        (name, -neg_score) if -neg_score >= min_dice else (None, None)
        for neg_score, name in best_matches
    ]
    result_df = scan_licenses(
        create_documents_df(spark, enumerate(texts)), templates, min_dice
    )
    assert collect_by_key(result_df, "doc_id", "license", "dice") == dict(
        enumerate(expected)
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []])
def test_edge_case_rows_have_no_license(spark, rows):
    result_df = scan_licenses(
        with_conflicting_columns(create_documents_df(spark, rows))
    )
    assert values(result_df, "doc_id", "license", "dice") == Counter(
        (doc_id, None, None) for doc_id, _ in rows
    )
