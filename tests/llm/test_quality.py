import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_final_plan, create_df, collect_by_key, values
from tillhouse.llm.quality import drop_low_quality, evaluate_quality, compute_text_stats
from tillhouse.llm.queries import quality_verdicts, read_table
from tillhouse.llm.sketches import merge_sketches, estimate_quantiles, build_sketch

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_counts(text):
    words = [word.decode() for word in text.encode().split()]
    lines = [line for line in text.split("\n") if line.encode().split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    frequencies = Counter(trigrams)
    n_repeated = len(
        {
            i + offset
            for i, gram in enumerate(trigrams)
            if frequencies[gram] > 1
            for offset in range(3)
        }
    )
    counts = (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
    )
    return *counts, n_repeated, len(words) < 50 or 2 * n_repeated > len(words)


def test_counts_and_base_rules_match_reference_implementation(spark):
    rng, fragments = random.Random(1), [
        "a",
        "b",
        "é😀",
        "#",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        " ",
    ]
    words = [f"w{i}" for i in range(60)]
    boundary_cases = [
        words[:49],
        words[:50],
        words[:45] + words[:15],
        words[:44] + words[:15],
    ]
    texts = [
        *map(" ".join, boundary_cases),
        *("".join(rng.choices(fragments, k=rng.randint(0, 300))) for _ in range(200)),
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(texts, 100)]
    actual = values(
        evaluate_quality(with_conflicting_columns(create_documents_df(spark, rows))),
        "doc_id",
        *COUNT_COLUMNS,
    )
    assert actual == Counter(
        (doc_id, *reference_counts(text or "")) for doc_id, text in rows
    )
    assert [reference_counts(text)[-1] for text in texts[:4]] == [
        True,
        False,
        False,
        True,
    ]


def test_outlier_thresholds_are_computed_per_source(spark):
    def make_table_text(seed):
        return generate_text(100, seed).replace(" ", " | ", 40)

    rows = [(i, generate_text(100, i), "en", None) for i in range(60)]
    rows += [(100 + i, make_table_text(i), "en", "tables") for i in range(12)]
    rows += [
        (200, make_table_text(0), "en", None),
        (201, make_table_text(0), "en", "tiny"),
        (202, make_table_text(0), None, "tiny"),
        (0, None, "en", None),
    ]
    docs = with_conflicting_columns(create_documents_df(spark, [*rows, rows[1]]))
    rejected_df = (
        evaluate_quality(docs, min_group=10)
        .filter("NOT kept")
        .selectExpr("doc_id", "array_join(failed_rules, ',') AS why")
    )
    assert collect_by_key(rejected_df, "doc_id", "why") == {
        200: "symbols",
        201: "symbols",
        0: "",
    }
    filtered_df = drop_low_quality(docs, min_group=10)
    assert filtered_df.columns == docs.columns
    assert values(filtered_df, "doc_id") == Counter(
        [1, *range(60), *range(100, 112), 202]
    )


def test_merged_sketches_match_global_sketch_and_preserve_error_bound(spark):
    samples = np.append(np.zeros(300), np.random.default_rng(1).lognormal(0, 3, 2000))
    df = create_df(
        spark,
        [(i % 7, value) for i, value in enumerate(samples.tolist())],
        "part int, value double",
    )
    merged_sketch = merge_sketches(build_sketch(df, ["part"], "value"), [])
    assert values(merged_sketch) == values(build_sketch(df, [], "value"))
    probabilities = {"low": 0.1, "middle": 0.5, "high": 0.99}
    exact_quantiles = np.quantile(
        samples, list(probabilities.values()), method="inverted_cdf"
    )
    assert estimate_quantiles(merged_sketch, [], probabilities).first()[
        1:
    ] == pytest.approx(tuple(exact_quantiles), rel=0.01)


def test_quality_filter_agrees_with_labels(spark, data_dir):
    verdicts_df = (
        quality_verdicts(spark, data_dir)
        .filter("NOT base_failed")
        .join(read_table(spark, data_dir, "labels"), "doc_id")
    )
    outcomes = values(verdicts_df, "quality", "kept")
    assert (
        outcomes[1, True] > 100 * outcomes[1, False]
        and outcomes[0, False] > 10 * outcomes[0, True]
    )


def test_text_stats_plan_has_no_python_udf_or_shuffle(spark):
    plan = get_final_plan(
        compute_text_stats(create_documents_df(spark, EDGE_CASE_ROWS))
    )
    assert "Python" not in plan and "Exchange" not in plan
