"""The gap-weighted subsequence kernel (Lodhi et al., 2002), and a support vector machine on Nyström landmarks."""

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np

from roomledger.llm.batches import (
    sizes_to_offsets,
    to_code_points,
    hash_shape,
    sizes_to_group_ids,
    concat_ranges,
)

SUBSEQUENCE_LENGTH = 4
MAX_GAPS = 2
DECAY = 0.7
HASH_BITS = 22
STRINGS_PER_BLOCK = 512
# Kernel expansions are summed in fixed point with this step, so a span's margin doesn't depend on preceding text.
QUANTIZATION_STEP = 2**-32

OFFSET_PATTERNS = [
    (0, *rest)
    for rest in combinations(
        range(1, SUBSEQUENCE_LENGTH + MAX_GAPS), SUBSEQUENCE_LENGTH - 1
    )
]

# Maps (code points, span starts, span stops) to one score per span.
SpanFunction = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


class LandmarkKernel:
    """Evaluates the kernel between arbitrary strings and a fixed set of landmark strings.

    Similarity is based on shared subsequences of `SUBSEQUENCE_LENGTH` characters, each downweighted by `DECAY` per
    skipped character. The kernel is length-normalized, so identical strings with no repeated subsequence score 1.
    """

    def __init__(self, landmarks: list[str]):
        self.landmarks = landmarks
        string_ids, hashes, weights = _extract_subsequences(landmarks)
        order = hashes.argsort()
        self.owners = string_ids[order]
        self.hashes = hashes[order]
        self.weights = weights[order]
        self.bounds = sizes_to_offsets(
            np.bincount(hashes, minlength=2**HASH_BITS)
        ).astype(np.int32)

    def blocks(self, strings: list[str]) -> Iterator[np.ndarray]:
        """Yield the strings-by-landmarks kernel matrix in blocks of rows."""
        n_landmarks = len(self.landmarks)
        for block in (
            strings[i : i + STRINGS_PER_BLOCK]
            for i in range(0, len(strings), STRINGS_PER_BLOCK)
        ):
            string_ids, hashes, weights = _extract_subsequences(block)
            starts = self.bounds[hashes]
            counts = self.bounds[hashes + 1] - starts
            match_indices = concat_ranges(starts, counts)
            flat_indices = (
                np.repeat(string_ids * n_landmarks, counts) + self.owners[match_indices]
            )
            similarities = np.bincount(
                flat_indices,
                np.repeat(weights, counts) * self.weights[match_indices],
                len(block) * n_landmarks,
            )
            yield similarities.reshape(len(block), n_landmarks).astype(np.float32)

    def expansion(self, coefficients: np.ndarray) -> SpanFunction:
        """Return a function that computes `kernel(spans, landmarks) @ coefficients`.

        Each subsequence in the input is looked up once, regardless of how many landmarks or spans contain it.
        """
        hash_weights = np.bincount(
            self.hashes,
            self.weights * coefficients[self.owners] / QUANTIZATION_STEP,
            2**HASH_BITS,
        )
        hash_weights = hash_weights.astype(np.int64)

        def evaluate(
            characters: np.ndarray, starts: np.ndarray, stops: np.ndarray
        ) -> np.ndarray:
            total = np.zeros(len(starts))
            for n_gaps, last_offset in enumerate(
                range(SUBSEQUENCE_LENGTH - 1, SUBSEQUENCE_LENGTH + MAX_GAPS)
            ):
                patterns = (
                    pattern for pattern in OFFSET_PATTERNS if pattern[-1] == last_offset
                )
                prefix_sums = sizes_to_offsets(
                    sum(
                        hash_weights.take(hash_shape(characters, pattern, HASH_BITS))
                        for pattern in patterns
                    )
                )
                span_sums = prefix_sums.take(
                    np.maximum(stops - last_offset, starts), mode="clip"
                ) - prefix_sums.take(starts, mode="clip")
                total += DECAY**n_gaps * span_sums
            return total * QUANTIZATION_STEP / _normalization_factors(stops - starts)

        return evaluate

    def whitening(self) -> np.ndarray:
        """Return the whitening matrix that maps kernel values to features whose dot products approximate the kernel."""
        eigvals, eigvecs = np.linalg.eigh(
            np.concatenate(list(self.blocks(self.landmarks)), dtype=np.float64)
        )
        return (eigvecs[:, eigvals > 1e-4] / np.sqrt(eigvals[eigvals > 1e-4])).astype(
            np.float32
        )


def fit_svm(
    features: np.ndarray, labels: np.ndarray, costs: np.ndarray, max_iter: int = 20
) -> np.ndarray:
    """Minimise `|w|² / 2 + sum(cost * hinge(label * (features @ w - 1))²) / 2` using damped Newton steps.

    Labels are +1 or -1. The intercept is fixed at -1, so inputs that resemble no landmark are classified as negative.
    """

    def slack(weights: np.ndarray) -> np.ndarray:
        return (1 - labels * (features @ weights.astype(np.float32) - 1)).clip(0)

    def objective(weights: np.ndarray) -> float:
        return weights @ weights + costs @ slack(weights) ** 2

    weights = np.zeros(features.shape[1])
    for _ in range(max_iter):
        is_support = slack(weights) > 0
        sqrt_costs = np.sqrt(costs[is_support])
        scaled = features[is_support] * sqrt_costs[:, None].astype(np.float32)
        newton_weights = np.linalg.solve(
            np.eye(len(weights)) + scaled.T @ scaled,
            (sqrt_costs * (labels[is_support] + 1)).astype("f") @ scaled,
        )
        if np.array_equal(slack(newton_weights) > 0, is_support):
            return newton_weights
        weights = min(
            (
                weights + (newton_weights - weights) / 2**halvings
                for halvings in range(6)
            ),
            key=objective,
        )
    return weights


def _normalization_factors(lengths: np.ndarray) -> np.ndarray:
    all_lengths = np.arange(lengths.max(initial=0) + 1)
    squared_norms = sum(
        DECAY ** (2 * (pattern[-1] - SUBSEQUENCE_LENGTH + 1))
        * (all_lengths - pattern[-1]).clip(0)
        for pattern in OFFSET_PATTERNS
    )
    return np.sqrt(squared_norms.clip(1))[lengths]


def _extract_subsequences(
    strings: list[str],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the string index, hash and normalized weight of every subsequence occurrence."""
    lengths = np.array([len(string) for string in strings], np.int64)
    characters = to_code_points("".join(strings))
    string_ids = sizes_to_group_ids(lengths)
    occurrences = []
    for pattern in OFFSET_PATTERNS:
        hashes = hash_shape(characters, pattern, HASH_BITS)
        valid_starts = np.flatnonzero(
            string_ids[: len(hashes)] == string_ids[pattern[-1] :]
        )
        occurrences.append(
            (
                string_ids[valid_starts],
                hashes[valid_starts],
                np.full(
                    len(valid_starts), DECAY ** (pattern[-1] - SUBSEQUENCE_LENGTH + 1)
                ),
            )
        )
    string_ids, hashes, weights = map(np.concatenate, zip(*occurrences))
    return string_ids, hashes, weights / _normalization_factors(lengths)[string_ids]
