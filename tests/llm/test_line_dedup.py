import random
from collections import Counter
from itertools import product

import pytest
from pyspark.sql.functions import bit_count, col, expr, levenshtein

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_final_plan, create_df, collect_by_key, values
from tillhouse.llm.edit_distance import (
    bigram_parities,
    prefixes_within_edits,
    within_edits,
    strip_common_affixes,
)
from tillhouse.llm.line_dedup import dedup_lines


def apply_random_edits(text, num_edits, rng, alphabet="ab😀"):
    for _ in range(num_edits):
        pos = rng.randint(0, len(text))
        text = (
            text[:pos] + rng.choice(["", *alphabet]) + text[pos + rng.randint(0, 1) :]
        )
    return text


def is_within_edit_distance(left, right, max_edits):
    while left and right and left[0] == right[0]:
        left, right = left[1:], right[1:]
    if not left or not right:
        return len(left + right) <= max_edits
    return max_edits > 0 and any(
        is_within_edit_distance(left[i:], right[j:], max_edits - 1)
        for i, j in [(1, 1), (1, 0), (0, 1)]
    )


def reference_line_dedup(rows, max_edits, min_length):
    seen, texts = [], {}
    for doc_id, text in rows:
        kept_lines = []
        for line in text.split("\n"):
            near_matches = (
                min(len(line), len(prev)) >= min_length
                and is_within_edit_distance(line, prev, max_edits)
                for prev in seen
            )
            if not line.strip() or not (line in seen or any(near_matches)):
                kept_lines.append(line)
            seen.append(line)
        texts[doc_id] = "\n".join(kept_lines)
    return texts


@pytest.mark.parametrize("max_edits", [0, 2, 5, 14])
def test_bit_parallel_edit_distance_matches_levenshtein(spark, max_edits):
    rng = random.Random(max_edits)
    texts = ["".join(rng.choices("ab😀", k=rng.randint(0, 70))) for _ in range(1500)]
    pairs = [
        (text, apply_random_edits(text, rng.randint(0, 3 * max_edits + 2), rng))
        for text in texts
    ]
    left = col("one")
    right = col("other")
    distance = levenshtein("one", "other")
    flipped_bits = bit_count(bigram_parities(left).bitwiseXOR(bigram_parities(right)))
    checks = (
        within_edits(left, right, max_edits).alias("within"),
        distance <= max_edits,
        (flipped_bits <= 4 * distance).alias("b"),
    )
    assert values(
        create_df(spark, pairs, "one string, other string"), *checks
    ).keys() == {(True,) * 3, (False, False, True)}


@pytest.mark.parametrize("max_edits, crowd", [(2, 256), (2, 2), (3, 3)])
def test_similarity_join_matches_brute_force(spark, max_edits, crowd):
    rng = random.Random(crowd)
    base_lines = [
        *(generate_text(rng.randint(1, 7), seed) for seed in range(12)),
        "a" * 15,
        "ab" * 9,
    ]
    lines = [
        apply_random_edits(rng.choice(base_lines), rng.randint(0, 6), rng)
        for _ in range(400)
    ]
    lines += [
        f"Posted by member {rng.randrange(10**5)} in the forum" for _ in range(100)
    ]
    rng.shuffle(lines)
    rows = [
        (doc_id, "\n".join(lines[doc_id * 5 : doc_id * 5 + 5])) for doc_id in range(100)
    ]
    result_df = dedup_lines(
        create_documents_df(spark, rows),
        max_edits=max_edits,
        min_near_length=6,
        crowd=crowd,
    )
    assert collect_by_key(result_df, "doc_id", "text") == reference_line_dedup(
        rows, max_edits, 6
    )


def test_edit_threshold_is_eight_for_100_character_lines(spark):
    lines = [
        generate_text(40, seed)[:length] for seed, length in enumerate([100, 100, 99])
    ]
    edited_lines = [
        line[:50] + "#" * num_inserts + line[50:]
        for line, num_inserts in zip(lines, [8, 9, 3])
    ]
    result_df = dedup_lines(
        create_documents_df(
            spark, [(1, "\n".join(lines)), (2, "\n".join(edited_lines))]
        ),
        "gone",
    )
    assert {row.doc_id: row.gone for row in result_df.collect()} == {1: [], 2: [0]}


@pytest.mark.parametrize("crowd", [256, 2])
def test_similarity_join_matches_levenshtein_across_length_classes(spark, crowd):
    rng = random.Random(crowd)
    base_lines = [
        generate_text(60, seed)[: rng.choice([97, 100, 103, 130, 162, 250])]
        for seed in range(60)
    ]
    lines = base_lines + [
        apply_random_edits(rng.choice(base_lines), rng.randint(1, 12), rng)
        for _ in range(240)
    ]
    rng.shuffle(lines)
    docs = create_documents_df(spark, enumerate(lines))
    threshold_sql = "if(least(length(a.text), length(b.text)) < 100, 2, 8)"
    is_duplicate = expr(
        f"b.doc_id < a.doc_id AND levenshtein(a.text, b.text) <= {threshold_sql}"
    )
    expected_df = docs.alias("a").join(docs.alias("b"), is_duplicate, "left_semi")
    assert values(
        dedup_lines(docs, crowd=crowd).filter("text = ''"), "doc_id"
    ) == values(expected_df, "doc_id")


def test_detects_near_duplicates_for_any_intact_segment_and_line_order(spark):
    rng, lines = random.Random(7), []
    for length, intact_segment, longer_first in product(
        [100, 131, 260, 483], range(9), [False, True]
    ):
        shorter = rng.choices(rng.choice(["abcde ", "aя語😀e "]), k=length)
        segment_length = {100: 11, 131: 11, 260: 28, 483: 39}[length]
        longer = list(shorter)
        for segment in {*range(-4, 5)} - {intact_segment - 4}:
            longer[segment * segment_length + segment_length // 2] += rng.choice("#é😀")
        lines += map("".join, (longer, shorter) if longer_first else (shorter, longer))
    emptied_df = dedup_lines(create_documents_df(spark, enumerate(lines))).filter(
        "text = ''"
    )
    assert sorted(values(emptied_df, "doc_id")) == list(range(1, len(lines), 2))


def test_strip_common_affixes_respects_character_boundaries(spark):
    expected = {
        ("aéz", "aèz"): ["é", "è"],
        ("aéz", "aĩz"): ["é", "ĩ"],
        ("😀😀", "😀😁😀"): ["", "😁"],
        ("語", "語"): ["", ""],
        ("", "語"): ["", "語"],
    }
    pairs_df = create_df(spark, list(expected), "a string, b string").select(
        "*", strip_common_affixes(col("a"), col("b"))
    )
    assert {
        (left, right): stripped for left, right, stripped in pairs_df.collect()
    } == expected


def test_prefix_filter_has_no_false_negatives(spark):
    rng = random.Random(8)
    texts = ["".join(rng.choices("ab😀", k=rng.randint(0, 40))) for _ in range(1500)]
    pairs_df = create_df(
        spark,
        [(text, apply_random_edits(text, rng.randint(0, 9), rng)) for text in texts],
        "a string, b string",
    )
    checks = (
        prefixes_within_edits(col("a"), col("b"), 3, 12).alias("passes"),
        levenshtein("a", "b") <= 3,
    )
    assert values(pairs_df, *checks).keys() == {
        (True, True),
        (True, False),
        (False, False),
    }


def test_threshold_boundaries_and_edge_case_rows(spark):
    line_20_chars = "abcdefghijklmnopqrst"
    long_text = dict(EDGE_CASE_ROWS)[7]
    cases = {
        (20, f"{line_20_chars}\n\n{line_20_chars}\n\nOne"): (
            f"{line_20_chars}\n\n",
            (2, 4),
        ),
        (21, "abcdefgXijklmnopqrsY\nZZZdefghijklmnopqrst\n" + line_20_chars[1:]): (
            "ZZZdefghijklmnopqrst\n" + line_20_chars[1:],
            (0,),
        ),
        (22, f"!{long_text}!"): ("", (0,)),
    }
    docs = with_conflicting_columns(
        create_documents_df(spark, [*EDGE_CASE_ROWS, *cases])
    )
    result_df = dedup_lines(docs, "gone")
    assert result_df.columns == [*docs.columns, "gone"]
    expected = [(*row, ()) for row in EDGE_CASE_ROWS] + [
        (row[0], *outcome) for row, outcome in cases.items()
    ]
    assert Counter(
        (row.doc_id, row.text, tuple(row.gone)) for row in result_df.collect()
    ) == Counter(expected)
    assert "Python" not in get_final_plan(result_df)


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(create_documents_df(spark, [])).count() == 0
