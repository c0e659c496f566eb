"""Tests for the toxicity classifier. The sentences and insults are synthetic test data."""

import random
from collections import Counter
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df, collect_by_key, values
from tillhouse.llm.queries import read_table, toxicity_scores
from tillhouse.llm.string_kernel import SubsequenceVectors
from tillhouse.llm.toxicity import drop_toxic, score_toxicity, train_toxicity

LABEL_SCHEMA = "doc_id long, toxic int"
INSULTS = ["nitwit", "blockhead", "dunce", "buffoon"]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (
            n,
            f"{generate_text(6, n)} {'' if n % 4 else rng.choice(INSULTS)} {generate_text(4, 1000 + n)}.",
        )
        for n in range(100, 700)
    ]
    labels = [(n, int(n % 4 == 0)) for n, _ in rows] + [
        (1, 1),
        (2, 0),
        (4, None),
        (None, 1),
        (101, 0),
    ]
    return train_toxicity(
        with_conflicting_columns(create_documents_df(spark, rows + EDGE_CASE_ROWS)),
        create_df(spark, labels, LABEL_SCHEMA),
        landmarks=64,
    )


def test_kernel_weights_shared_subsequences_by_gap_length():
    def reference_vector(string):
        weights, padded = Counter(), f" {string} "
        for indices in (
            *combinations(range(len(padded)), 3),
            *combinations(range(len(padded)), 4),
        ):
            if (gap_length := indices[-1] - indices[0] + 1 - len(indices)) <= 2:
                weights["".join(padded[i] for i in indices)] += 0.6**gap_length
        return Counter(
            {
                key: weight / np.linalg.norm(list(weights.values()))
                for key, weight in weights.items()
            }
        )

    strings = ["", "a", "dunce", "duxnce", "banana", "ananas", "é😀é😀é"]
    expected = [
        [
            sum(
                weight * reference_vector(right)[key]
                for key, weight in reference_vector(left).items()
            )
            for right in strings
        ]
        for left in strings
    ]
    vectors = SubsequenceVectors.of(strings)
    assert vectors.kernel(vectors) == pytest.approx(np.array(expected), abs=1e-6)


def test_detects_insults_obfuscated_with_spaces_or_inserted_characters(spark, model):
    obfuscated_insults = [
        "NITWIT!",
        "n i t w i t",
        "d.u.n.c.e",
        "block-head",
        "bloockhead",
        "buffxoon",
        "nit7wit",
    ]
    texts = [
        f"{generate_text(20, 1)} {word} {generate_text(20, 2)}"
        for word in [*obfuscated_insults, "", "window", "dinner"]
    ]
    predictions = collect_by_key(
        score_toxicity(create_documents_df(spark, enumerate(texts)), model),
        "doc_id",
        "predicted",
    )
    assert [predictions[doc_id] for doc_id in range(len(texts))] == [1] * len(
        obfuscated_insults
    ) + [0, 0, 0]


def test_keeps_edge_case_rows_and_drops_long_text_ending_in_insults(spark, model):
    docs_df = with_conflicting_columns(
        create_documents_df(
            spark,
            [
                *EDGE_CASE_ROWS,
                (50, f"{generate_text(30_000, 3)} you nitwit, you dunce"),
            ],
        )
    )
    assert all(
        0 <= score <= 1 for score in values(score_toxicity(docs_df, model), "score")
    )
    non_toxic_df = drop_toxic(docs_df, model)
    assert non_toxic_df.columns == docs_df.columns and values(
        non_toxic_df, "doc_id", "text"
    ) == Counter(EDGE_CASE_ROWS)


def test_mislabeled_document_does_not_make_repeated_word_toxic(spark):
    rows = [
        (
            n,
            f"{generate_text(6, n)} {'' if n % 4 else 'nitwit'} {generate_text(4, 1000 + n)}.",
        )
        for n in range(1, 200)
    ]
    rows.append((0, "Marzipan. " * 20))
    labels_df = create_df(spark, [(n, int(n % 4 == 0)) for n, _ in rows], LABEL_SCHEMA)
    trained_model = train_toxicity(
        create_documents_df(spark, rows), labels_df, landmarks=64
    )
    test_df = create_documents_df(
        spark,
        [
            (1, f"{generate_text(10, 5)} marzipan"),
            (2, f"{generate_text(10, 5)} nitwit"),
        ],
    )
    assert collect_by_key(
        score_toxicity(test_df, trained_model), "doc_id", "predicted"
    ) == {1: 0, 2: 1}


def test_oversized_texts_do_not_displace_others_from_training_sample(spark):
    short_rows = [(n, generate_text(3, n)) for n in range(40)]
    long_rows = [(n, generate_text(1500, n)) for n in range(40, 140)]
    labels_df = create_df(spark, [(n, n % 2) for n in range(140)], LABEL_SCHEMA)
    with patch("tillhouse.llm.toxicity.fit_model") as mock_fit:
        train_toxicity(
            create_documents_df(spark, short_rows + long_rows),
            labels_df,
            sample_chars=32_000,
        )
    assert mock_fit.call_args.args[0].to_pylist() == sorted(
        {text for _, text in short_rows}
    )


@pytest.mark.parametrize("labels", [[], [(4, 0)], [(4, 1)], [(2, 1), (4, 0)]])
def test_predicts_non_toxic_when_either_class_has_no_training_words(spark, labels):
    docs_df = create_documents_df(spark, EDGE_CASE_ROWS[:6])
    scores_df = score_toxicity(
        docs_df, train_toxicity(docs_df, create_df(spark, labels, LABEL_SCHEMA))
    )
    assert values(scores_df, "score", "predicted") == {(0.0, 0): 6}


def test_held_out_precision_and_recall_exceed_90_percent(spark, data_root):
    dataset_dir = str(data_root / "sf0.1")
    held_out_df = (
        toxicity_scores(spark, dataset_dir)
        .filter("held_out")
        .join(read_table(spark, dataset_dir, "labels"), "doc_id")
    )
    confusion_matrix = values(held_out_df, "toxic", "predicted")
    assert (
        confusion_matrix[1, 1] > 9 * confusion_matrix[1, 0]
        and confusion_matrix[1, 1] > 9 * confusion_matrix[0, 1]
    )
