"""Train the toxicity model on labelled sentences and score texts with it.

An insult is a short span of a sentence, so a sentence's margin is the maximum margin of its spans. Training uses
the multiple-instance SVM of Andrews et al. (2002): each sentence is represented by its highest-scoring span under
the current model. A span is either a lowercased word with punctuation removed, which normalizes `i.d.i.o.t`, or a
run of single letters, which normalizes `i d i o t`. The gapped subsequence kernel handles inserted letters.
"""

from __future__ import annotations

import random
from collections.abc import Callable
from dataclasses import dataclass
from string import ascii_lowercase, digits
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.string_kernel import (
    KernelMachine,
    SubsequenceVectors,
    fit_kernel_machine,
)
from tillhouse.llm.workers import split_words, strings

_MIN_SPELLED_LETTERS = 4
_TRAINING_PASSES = 4
_SVM_COST = 30.0
# The highest-scoring sentence of a toxic text stays unlabelled if its margin is below this threshold.
_UNCERTAIN_MARGIN = -0.5
# Attribution threshold above which a span is initially treated as an insult.
_MIN_ATTRIBUTION = 0.3
# Prefix length used as a stem to group possible forms of a word when estimating the initial margins.
_STEM_CHARACTERS = 5
# An insult gets full weight once this many toxic texts contain it or a span with kernel similarity >= `_ALIKE`.
_FULL_SUPPORT, _ALIKE = 3, 0.3
# A text with this many distinct spans needs twice the evidence of a very short one, as it has more chance matches.
_HALVING_SPANS = 300


class Spans(NamedTuple):
    """The `distinct` spans in a batch of texts, with the text index and span index of each occurrence."""

    distinct: list[str]
    texts: np.ndarray
    spans: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Spans:
        words, offsets = split_words(texts)
        words = words.dictionary_encode()
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(words.dictionary), r"[^\pL\pN]+", ""
        )
        text_ids = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(offsets))
        word_ids = words.indices.to_numpy()

        is_letter = (pc.utf8_length(normalized).to_numpy() == 1)[word_ids]
        continues_run = is_letter[1:] & is_letter[:-1] & (text_ids[1:] == text_ids[:-1])
        runs = np.flatnonzero(
            np.diff(continues_run, prepend=False, append=False)
        ).reshape(-1, 2) + [0, 1]
        runs = runs[runs[:, 1] - runs[:, 0] >= _MIN_SPELLED_LETTERS]
        spelled_words = pa.array(
            [
                "".join(strings(normalized.take(word_ids[start:end])))
                for start, end in runs
            ],
            normalized.type,
        )

        encoded = pa.concat_arrays([normalized, spelled_words]).dictionary_encode()
        span_ids = encoded.indices.to_numpy()
        occurrences = np.append(text_ids, text_ids[runs[:, 0]]), np.append(
            span_ids[word_ids], span_ids[len(normalized) :]
        )
        return cls(strings(encoded.dictionary), *occurrences)

    def greatest(self, values: np.ndarray, text_count: int) -> np.ndarray:
        """Return the maximum span value for each text."""
        max_values = np.full(text_count, -np.inf, values.dtype)
        np.maximum.at(max_values, self.texts, values[self.spans])
        return max_values

    def counts(self, text_mask: np.ndarray) -> np.ndarray:
        """Count the occurrences of each span in the texts selected by `text_mask`."""
        return np.bincount(
            self.spans[text_mask[self.texts]], minlength=len(self.distinct)
        )

    def once_per_text(self) -> Spans:
        pairs = np.sort(self.texts.astype(np.int64) << 32 | self.spans)
        pairs = pairs[np.diff(pairs, prepend=-1) > 0]
        return Spans(
            self.distinct, (pairs >> 32).astype(np.int32), pairs.astype(np.int32)
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A span-level SVM and the logistic regression coefficients that map a text's features to a probability."""

    machine: KernelMachine
    curve: np.ndarray

    def scores(
        self, texts: pa.Array, margin_fn: Callable[[list[str]], list] | None = None
    ) -> np.ndarray:
        spans = Spans.of(texts).once_per_text()
        margins = np.array((margin_fn or self.machine.margins)(spans.distinct))
        return _sigmoid(_build_text_features(spans, margins, len(texts)) @ self.curve)


def fit_model(
    texts: pa.Array, is_toxic: np.ndarray, toxic_fraction: float, num_landmarks: int
) -> ToxicityModel:
    """Fit the SVM on individual sentences, then calibrate it on whole texts with logistic regression.

    `toxic_fraction` is the prevalence of toxic texts in the population from which the stratified sample was drawn.
    If either class has no examples, the returned model scores every text as zero.
    """
    sentences = pc.split_pattern_regex(texts, r"[.!?]\s|\n")
    text_ids = pc.list_parent_indices(sentences).to_numpy().astype(np.int32)
    sentence_spans = Spans.of(sentences.flatten())
    text_spans = sentence_spans._replace(
        texts=text_ids[sentence_spans.texts]
    ).once_per_text()
    if len(np.unique(is_toxic[text_spans.texts])) < 2:
        return ToxicityModel(
            KernelMachine(np.empty(0, np.int64), np.empty(0), -1.0),
            np.array([-np.inf, 0, 0]),
        )

    margins = _estimate_initial_margins(text_spans, is_toxic)
    toxic_text_counts = text_spans.counts(is_toxic)
    clean_counts = np.zeros(len(margins), np.int64)
    for _ in range(_TRAINING_PASSES):
        toxic_counts, candidate_counts = _label_sentences(
            sentence_spans, text_ids, is_toxic, margins
        )
        if not toxic_counts.any():
            break
        # Cap the counts: a text has only one label, so repeating a sentence adds no evidence.
        toxic_counts = np.minimum(toxic_counts, toxic_text_counts)
        new_negatives = np.flatnonzero((candidate_counts > 0) & (clean_counts == 0))
        hard_negatives = new_negatives[
            np.argsort(-margins[new_negatives], kind="stable")[: 3 * num_landmarks]
        ]
        clean_counts[hard_negatives] = candidate_counts[hard_negatives]
        svm = _fit_on_spans(
            sentence_spans.distinct, toxic_counts, clean_counts, margins, num_landmarks
        )
        margins = svm.margins(sentence_spans.distinct).astype(np.float32)
    weights = np.where(
        is_toxic,
        toxic_fraction / is_toxic.mean(),
        (1 - toxic_fraction) / (1 - is_toxic.mean()),
    )
    return ToxicityModel(
        svm,
        _fit_logistic_regression(
            _build_text_features(text_spans, margins, len(texts)), is_toxic, weights
        ),
    )


def _label_sentences(
    sentence_spans: Spans,
    text_ids: np.ndarray,
    is_toxic: np.ndarray,
    margins: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Label the sentences and count, per span, the toxic and clean sentences in which it scores highest.

    Every sentence of a clean text is labelled clean. A sentence of a toxic text is labelled toxic if it contains
    an insult, or if it is the text's highest-scoring sentence and exceeds `_UNCERTAIN_MARGIN`. The rest stay
    unlabelled.
    """
    sentence_margins = sentence_spans.greatest(margins, len(text_ids))
    text_margins = np.full(len(is_toxic), -np.inf, margins.dtype)
    np.maximum.at(text_margins, text_ids, sentence_margins)
    exceeds_threshold = sentence_margins > np.where(
        sentence_margins == text_margins[text_ids], _UNCERTAIN_MARGIN, 0
    )
    is_top_span = (
        margins[sentence_spans.spans] == sentence_margins[sentence_spans.texts]
    )

    def count_top_spans(has_label: np.ndarray) -> np.ndarray:
        return np.bincount(
            sentence_spans.spans[is_top_span & has_label[sentence_spans.texts]],
            minlength=len(margins),
        )

    return count_top_spans(is_toxic[text_ids] & exceeds_threshold), count_top_spans(
        ~is_toxic[text_ids]
    )


def _estimate_initial_margins(spans: Spans, is_toxic: np.ndarray) -> np.ndarray:
    """Estimate margins by splitting one unit of attribution per toxic text among its spans that clean texts lack.

    Splitting keeps the many rare words of a heavily duplicated toxic text from being mistaken for insults. Each
    form of a word may be rare, so the forms pool their attribution when their stem better predicts toxicity.
    """

    def compute_purity(occurrences: Spans) -> np.ndarray:
        return occurrences.counts(is_toxic) / (np.bincount(occurrences.spans) + 2)

    stems = pc.utf8_slice_codeunits(
        pa.array(spans.distinct), 0, _STEM_CHARACTERS
    ).dictionary_encode()
    stem_ids = stems.indices.to_numpy()
    span_purity = compute_purity(spans)
    stem_purity = compute_purity(
        Spans(
            strings(stems.dictionary), spans.texts, stem_ids[spans.spans]
        ).once_per_text()
    )[stem_ids]
    text_ids = spans.texts[is_toxic[spans.texts]]
    span_ids = spans.spans[is_toxic[spans.texts]]
    weights = np.maximum(span_purity, stem_purity)[span_ids] ** 16
    attribution = np.bincount(
        span_ids,
        weights / np.bincount(text_ids, weights)[text_ids],
        len(spans.distinct),
    )
    attribution = np.where(
        stem_purity >= span_purity,
        np.bincount(stem_ids, attribution * (stem_purity >= span_purity))[stem_ids],
        attribution,
    )
    return (attribution / min(_MIN_ATTRIBUTION, attribution.max() / 2) - 1).astype(
        np.float32
    )


def _fit_on_spans(
    spans: list[str],
    toxic_counts: np.ndarray,
    clean_counts: np.ndarray,
    margins: np.ndarray,
    num_landmarks: int,
) -> KernelMachine:
    """Fit the SVM on spans weighted by sentence count, with frequent insults and hard negatives as landmarks."""
    toxic_ids, clean_ids = np.flatnonzero(toxic_counts), np.flatnonzero(clean_counts)
    toxic_ids = toxic_ids[np.argsort(-toxic_counts[toxic_ids], kind="stable")][
        : 4 * num_landmarks
    ]
    clean_ids = clean_ids[np.argsort(-margins[clean_ids], kind="stable")]
    insults = [spans[span_id] for span_id in toxic_ids]
    clean_spans = [spans[span_id] for span_id in clean_ids]
    discounted_counts = _discount_unsupported_spans(insults, toxic_counts[toxic_ids])
    misspellings = sorted(
        _generate_misspellings(insults, discounted_counts, num_landmarks) - set(spans)
    )
    labels = np.repeat(
        np.float32([1, -1]), [len(misspellings) + len(insults), len(clean_spans)]
    )
    costs = _SVM_COST * np.sqrt(
        np.concatenate(
            [
                np.full(len(misspellings), 0.1),
                discounted_counts,
                clean_counts[clean_ids],
            ]
        )
    )
    return fit_kernel_machine(
        misspellings + insults + clean_spans,
        labels,
        costs,
        (insults[: num_landmarks // 2] + clean_spans)[:num_landmarks],
    )


def _discount_unsupported_spans(insults: list[str], counts: np.ndarray) -> np.ndarray:
    """Sharply reduce the counts of spans with little support in other texts, as they may come from label noise."""
    vectors = SubsequenceVectors.of(insults)
    similarity = vectors.kernel(vectors)
    support = np.maximum(
        np.where(similarity >= _ALIKE, similarity, 0) @ counts.astype(np.float32),
        counts,
    )
    return counts * np.minimum(support / min(_FULL_SUPPORT, support.max()), 1) ** 8


def _generate_misspellings(
    insults: list[str], counts: np.ndarray, num_variants: int
) -> set[str]:
    """Generate synthetic misspellings so that the SVM learns to rely on gapped subsequence matches."""
    rng, misspellings = random.Random(0), set()
    for insult in filter(None, rng.choices(insults, counts.tolist(), k=num_variants)):
        pos = rng.randint(1, max(len(insult) - 1, 1))
        misspellings.add(
            insult[:pos]
            + rng.choice([insult[pos - 1], rng.choice(ascii_lowercase + digits)])
            + insult[pos:]
        )
    return misspellings


def _build_text_features(
    spans: Spans, margins: np.ndarray, text_count: int
) -> np.ndarray:
    """Build each text's features: an intercept, its maximum margin and its length-normalized total span score."""
    span_scores = np.clip((margins + 1) / 2, 0, 1) ** 3
    length_norm = 1 + np.bincount(spans.texts, minlength=text_count) / _HALVING_SPANS
    total_scores = (
        np.bincount(spans.texts, span_scores[spans.spans], text_count) / length_norm
    )
    max_margins = np.clip(spans.greatest(margins, text_count), -1.25, 1)
    return np.column_stack([np.ones(text_count), max_margins, np.log1p(total_scores)])


def _fit_logistic_regression(
    features: np.ndarray, is_toxic: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit by Newton's method. A small ridge penalty keeps the coefficients finite if the classes are separable."""
    coefficients = np.zeros(features.shape[1])
    ridge = 0.1 * np.eye(features.shape[1])
    for _ in range(30):
        probs = _sigmoid(features @ coefficients)
        gradient = features.T @ (weights * (probs - is_toxic)) + ridge @ coefficients
        coefficients -= np.linalg.solve(
            (features.T * weights * probs * (1 - probs)) @ features + ridge, gradient
        )
    return coefficients


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
