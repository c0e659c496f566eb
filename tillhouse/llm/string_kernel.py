"""A support vector machine with a subsequence string kernel, approximated using Nyström landmarks.

The kernel follows Lodhi et al., "Text Classification using String Kernels" (2002): two strings are similar if
they share subsequences, and each skipped character decays a subsequence's weight. Subsequences with more than
`_MAX_SKIPPED` skips are pruned, which makes the cost linear in string length. The kernel is normalized.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple

import numpy as np

from tillhouse.llm.workers import chunk_by_size, concat_ranges

_SUBSEQUENCE_LENGTHS = (3, 4)
_MAX_SKIPPED = 2
_DECAY = 0.6

_CHARACTERS_PER_BATCH = 2**16
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_STRING_BITS, _SKIP_BITS = 20, 2


class SubsequenceVectors(NamedTuple):
    """Strings represented as sparse unit vectors, with entries sorted by 42-bit subsequence hash."""

    hashes: np.ndarray
    strings: np.ndarray
    weights: np.ndarray
    count: int

    @classmethod
    def of(cls, strings: Sequence[str]) -> SubsequenceVectors:
        """Vectorize the strings, padding each with a space on both sides to mark its boundaries."""
        if len(strings) > 2**_STRING_BITS:
            raise ValueError(
                f"at most {2**_STRING_BITS} strings can be compared at once"
            )
        padded = "".join(f" {string} " for string in strings)
        code_points = np.frombuffer(padded.encode("utf-32-le"), "<u4").astype(np.uint64)
        string_ids = np.repeat(
            np.arange(len(strings), dtype=np.uint64),
            [len(string) + 2 for string in strings],
        )
        keys = []
        for length in _SUBSEQUENCE_LENGTHS:
            for offsets in combinations(range(1, length + _MAX_SKIPPED), length - 1):
                starts = np.flatnonzero(
                    string_ids[: -offsets[-1]] == string_ids[offsets[-1] :]
                )
                hashes = np.full(len(starts), length, np.uint64)
                for offset in (0, *offsets):
                    hashes = (
                        hashes ^ hashes >> 29 ^ code_points[starts + offset] << 8
                    ) * _HASH_MULTIPLIER
                entry_keys = (
                    hashes >> _STRING_BITS + _SKIP_BITS << _STRING_BITS
                    | string_ids[starts]
                )
                keys.append(entry_keys << _SKIP_BITS | offsets[-1] + 1 - length)
        keys = np.sort(np.concatenate(keys))
        entry_keys = keys >> _SKIP_BITS
        decay_weights = (_DECAY ** np.arange(2**_SKIP_BITS))[keys & 2**_SKIP_BITS - 1]
        group_starts = np.flatnonzero(np.diff(entry_keys.view(np.int64), prepend=-1))
        entry_keys = entry_keys[group_starts].view(np.int64)
        weights = np.add.reduceat(decay_weights, group_starts)
        string_ids = entry_keys & 2**_STRING_BITS - 1
        norms = np.sqrt(np.bincount(string_ids, weights**2))
        return cls(
            entry_keys >> _STRING_BITS,
            string_ids,
            weights / norms[string_ids],
            len(strings),
        )

    def dot(self, hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the inner product of each string with the given sparse vector."""
        starts = np.searchsorted(self.hashes, hashes)
        sizes = np.searchsorted(self.hashes, hashes, "right") - starts
        match_idx = concat_ranges(starts, sizes)
        return np.bincount(
            self.strings[match_idx],
            self.weights[match_idx] * np.repeat(weights, sizes),
            self.count,
        )

    def kernel(self, other: SubsequenceVectors) -> np.ndarray:
        """Return the kernel matrix, with one row per string in `self` and one column per string in `other`."""
        matrix = np.empty((other.count, self.count), np.float32)
        for string_id in range(other.count):
            mask = other.strings == string_id
            matrix[string_id] = self.dot(other.hashes[mask], other.weights[mask])
        return matrix.T


@dataclass(frozen=True)
class KernelMachine:
    """A fitted SVM whose weighted sum of landmark kernels is collapsed into one sparse vector over subsequences."""

    hashes: np.ndarray
    weights: np.ndarray
    bias: float

    def margins(self, strings: Sequence[str]) -> np.ndarray:
        batch_ranges = chunk_by_size(
            [len(string) + 2 for string in strings], _CHARACTERS_PER_BATCH
        )
        batches = (
            SubsequenceVectors.of(strings[start:end]) for start, end in batch_ranges
        )
        return (
            np.concatenate(
                [[], *(batch.dot(self.hashes, self.weights) for batch in batches)]
            )
            + self.bias
        )


def fit_kernel_machine(
    strings: Sequence[str],
    labels: np.ndarray,
    sample_weights: np.ndarray,
    landmarks: Sequence[str],
) -> KernelMachine:
    """Project the strings onto the span of the landmarks and fit a linear SVM there. `labels` are 1 or -1."""
    basis = SubsequenceVectors.of(landmarks)
    eigenvalues, eigenvectors = np.linalg.eigh(basis.kernel(basis))
    whitening = eigenvectors[:, eigenvalues > 1e-4] / np.sqrt(
        eigenvalues[eigenvalues > 1e-4]
    )
    features = SubsequenceVectors.of(strings).kernel(basis) @ whitening
    coefficients = _fit_squared_hinge(
        np.column_stack([features, np.ones(len(strings), np.float32)]),
        labels,
        sample_weights,
    )
    hashes, hash_idx = np.unique(basis.hashes, return_inverse=True)
    weights = np.bincount(
        hash_idx, basis.weights * (whitening @ coefficients[:-1])[basis.strings]
    )
    return KernelMachine(hashes, weights, float(coefficients[-1]))


def _fit_squared_hinge(
    features: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Fit with Newton's method in the primal (Chapelle 2007), repeatedly regressing on examples inside the margin."""

    def loss(weights: np.ndarray) -> float:
        return (
            weights @ weights
            + sample_weights @ np.maximum(1 - labels * (features @ weights), 0) ** 2
        )

    weights = np.zeros(features.shape[1], np.float32)
    for _ in range(50):
        in_margin = labels * (features @ weights) < 1
        weighted_features = features[in_margin].T * sample_weights[in_margin].astype(
            np.float32
        )
        newton_weights = np.linalg.solve(
            weighted_features @ features[in_margin] + np.eye(len(weights)),
            weighted_features @ labels[in_margin],
        )
        new_weights = min(
            (
                weights
                + 0.5**num_halvings * (newton_weights.astype(np.float32) - weights)
                for num_halvings in range(6)
            ),
            key=loss,
        )
        if loss(new_weights) > loss(weights) * (1 - 1e-4):
            break
        weights = new_weights
    return weights
