"""Tests that bound how much data line deduplication collects in one process and holds on disk at a time."""

import random
from unittest.mock import DEFAULT, patch

from pyspark.sql.functions import bit_count, col, explode, expr, levenshtein, lit

from tests.llm.corpus import create_documents_df, generate_text
from tests.llm.test_line_dedup import apply_random_edits
from tests.support import NO_BROADCAST, get_final_plan, create_df, values
from tillhouse.llm import line_dedup
from tillhouse.llm.edit_distance import letter_count_signature
from tillhouse.llm.frames import stored
from tillhouse.session import scoped_settings


def test_membership_filter_excludes_lines_without_candidates(spark):
    rng, key_counts = random.Random(1), []
    docs = create_documents_df(
        spark,
        [
            (doc_id, "".join(rng.choices("abcdefghijk ", k=300)))
            for doc_id in range(200)
        ],
    )
    with patch.object(
        line_dedup,
        "might_be_among",
        lambda keys, _: key_counts.append(keys.count()) or lit(True),
    ):
        assert line_dedup.find_duplicate_lines(docs).isEmpty()
    assert not any(key_counts)


def test_each_edit_flips_at_most_two_letter_count_signature_bits(spark):
    rng = random.Random(2)
    texts = ["".join(rng.choices("ab😀", k=rng.randint(0, 120))) for _ in range(500)]
    pairs_df = create_df(
        spark,
        [(text, apply_random_edits(text, rng.randint(0, 4), rng)) for text in texts],
        "a string, b string",
    )
    flipped_bits = bit_count(
        letter_count_signature(col("a"), "acdefghb").bitwiseXOR(
            letter_count_signature(col("b"), "acdefghb")
        )
    )
    assert pairs_df.filter(flipped_bits > 2 * levenshtein("a", "b")).isEmpty()
    assert not pairs_df.filter(flipped_bits > 2).isEmpty()


def test_batched_comparison_of_multi_bucket_lines_finds_all_duplicates(spark):
    rng = random.Random(3)
    base_lines = [
        generate_text(200, seed)[: rng.choice([140, 200, 330, 600])]
        for seed in range(15)
    ]
    docs = create_documents_df(
        spark,
        enumerate(
            apply_random_edits(line, rng.randint(2, 9), rng, "a 😀")
            for line in base_lines * 6
        ),
    )
    is_duplicate = expr(
        "b.doc_id < a.doc_id AND abs(len(a.text) - len(b.text)) <= 8 AND levenshtein(a.text, b.text) <= 8"
    )
    expected_df = docs.alias("a").join(docs.alias("b"), is_duplicate, "left_semi")
    with patch.object(line_dedup, "_MIN_TURN_BYTES", 1):
        with patch.object(
            line_dedup, "_compared", wraps=line_dedup._compared
        ) as compare_spy:
            duplicates_df = line_dedup.find_duplicate_lines(docs)
    assert max(call.args[-1] for call in compare_spy.call_args_list) > 1
    assert values(duplicates_df, "document.doc_id") == values(expected_df, "doc_id")


def test_lines_sharing_only_a_phrase_are_pruned_in_one_shuffle_without_text(spark):
    lines = [
        f"{generate_text(20, 1)[:40]} {bigram * 40}"
        for bigram in ("et", "ao", "ni", "hs", "rd", "lu", "gb")
    ]
    docs = stored(
        create_documents_df(spark, enumerate([*lines, lines[0], f"{lines[1]} too"]))
    )
    plans = []

    def capture_plans(df, *args):
        if {*df.columns} == {"digest", "key", "is_own"}:
            plans.append(get_final_plan(df))
        return stored(df, *args)

    fetched_lines = []
    original_compare = line_dedup._near_an_earlier_line

    def capture_lines(candidates_df, *args):
        fetched_lines.extend(values(candidates_df, "line"))
        return original_compare(candidates_df, *args)

    with scoped_settings(spark, NO_BROADCAST):
        with patch.multiple(
            line_dedup, stored=capture_plans, _near_an_earlier_line=capture_lines
        ):
            duplicates_df = line_dedup.find_duplicate_lines(docs)
    assert sorted(values(duplicates_df, "document.doc_id")) == [
        len(lines),
        len(lines) + 1,
    ]
    assert sorted(fetched_lines) == [lines[1], f"{lines[1]} too"]
    assert plans and all("ReusedExchange" in plan for plan in plans)


def test_batched_partitioning_of_skewed_buckets_finds_all_duplicates(spark):
    rng = random.Random(4)
    docs = create_documents_df(
        spark,
        [
            (doc_id, f"Posted by member {rng.randrange(10**5)} in the forum")
            for doc_id in range(60)
        ],
    )
    is_duplicate = expr("b.doc_id < a.doc_id AND levenshtein(a.text, b.text) <= 2")
    with patch.object(line_dedup, "_turn_count", lambda *_: 2):
        duplicates_df = line_dedup.find_duplicate_lines(docs, crowd=4)
    expected_df = docs.alias("a").join(docs.alias("b"), is_duplicate, "left_semi")
    assert values(duplicates_df, "document.doc_id") == values(expected_df, "doc_id")


def count_candidates_by_pass(docs, **options):
    """Return the duplicate lines and the number of comparison candidates in each of the two passes."""
    with patch.object(
        line_dedup, "_compared", wraps=line_dedup._compared
    ) as compare_spy:
        counts = []
        compare_spy.side_effect = (
            lambda df, *_: counts.append(df.select(explode("offered")).count())
            or DEFAULT
        )
        return line_dedup.find_duplicate_lines(docs, **options), counts


def test_skewed_bucket_of_near_duplicates_does_not_increase_candidate_count(spark):
    rng = random.Random(5)
    original = generate_text(200, 5)[:300]
    docs = create_documents_df(
        spark,
        [
            (doc_id, apply_random_edits(original, rng.randint(2, 7), rng, "a 😀"))
            for doc_id in range(120)
        ],
    )
    duplicates_df, candidate_counts = count_candidates_by_pass(docs, crowd=16)
    _, baseline_counts = count_candidates_by_pass(docs)
    is_duplicate = expr("b.doc_id < a.doc_id AND levenshtein(a.text, b.text) <= 8")
    expected_df = docs.alias("a").join(docs.alias("b"), is_duplicate, "left_semi")
    assert values(duplicates_df, "document.doc_id") == values(expected_df, "doc_id")
    assert sum(candidate_counts) <= sum(baseline_counts)


def test_near_duplicates_of_frequent_line_skip_pairwise_comparison(spark):
    original = generate_text(200, 6)[:300]
    lines = [
        original,
        original,
        *(f"{original[:150]}{i:03}{original[153:]}" for i in range(200)),
    ]
    duplicates_df, candidate_counts = count_candidates_by_pass(
        create_documents_df(spark, enumerate(lines))
    )
    assert sorted(values(duplicates_df, "document.doc_id")) == list(
        range(1, len(lines))
    )
    assert sum(candidate_counts) < 20


def test_segment_probes_shift_in_one_direction_only(spark):
    docs = create_documents_df(spark, [(1, generate_text(40, 7)[:120])])
    probe_counts = []
    with patch.object(
        line_dedup, "_sharing_a_bucket", wraps=line_dedup._sharing_a_bucket
    ) as bucket_spy:
        bucket_spy.side_effect = (
            lambda df, *_: probe_counts.append(df.count()) or DEFAULT
        )
        assert line_dedup.find_duplicate_lines(docs).isEmpty()
    assert probe_counts == [25]


def test_pair_sharing_many_segments_uses_single_bucket_key(spark):
    original = generate_text(200, 8)[:300]
    key_counts = []
    docs = create_documents_df(
        spark, [(1, original), (2, f"{original[:150]}#{original[151:]}")]
    )
    with patch.object(
        line_dedup, "_near_an_earlier_line", wraps=line_dedup._near_an_earlier_line
    ) as compare_spy:
        compare_spy.side_effect = (
            lambda df, *_: key_counts.append(df.select(explode("keys")).count())
            or DEFAULT
        )
        assert list(
            values(line_dedup.find_duplicate_lines(docs), "document.doc_id")
        ) == [2]
    assert key_counts == [2]
