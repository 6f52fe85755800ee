"""Toxicity scoring with a string-kernel support vector machine, trained on labelled sentences.

A sentence is covered by overlapping spans that cross word boundaries (see `spans`), and its margin is that of its
highest-scoring span. Training therefore alternates between selecting these spans and solving for the weights (the
multiple-instance SVM of Andrews et al., 2002). The subsequence kernel still recognizes a toxic phrase obfuscated with
inserted letters, spaces or punctuation, and a toxic phrase may consist of two individually harmless words.
"""

import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomledger.llm.batches import (
    ArrayFunction,
    build_case_folding_table,
    hash_shape,
    map_texts,
    sizes_to_group_ids,
    concat_ranges,
    reduce_groups,
    iter_slices,
)
from roomledger.llm.frames import collect_training_sample, with_struct_fields
from roomledger.llm.spans import WordSpans
from roomledger.llm.string_kernel import LandmarkKernel, SpanFunction, fit_svm

SENTENCE_BREAK = re.compile(r"(?<=\w\w[.!?])\s+|\n")
FRAGMENT_PATTERNS = [tuple(range(length)) for length in (4, 5, 7)]
CONTINUATION_PATTERN = tuple(range(10))
FRAGMENT_HASH_BITS = 22
# A log-likelihood ratio above this is significant, regardless of the median across toxic texts.
SIGNIFICANCE_THRESHOLD = 10
BASELINE_MARGIN = -1.0
# Small enough for the characters and their hashes to fit in the CPU cache.
BYTES_PER_BATCH = 2**17
# Total sample weight of all obfuscated variants of a toxic span, as a fraction of the span's own weight.
OBFUSCATION_WEIGHT = 0.3


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted model parameters. A span's margin is `kernel(span, landmarks) @ weights - 1`.

    A text's score is the logistic function of `calibration @ (highest margin, highest apart from that span, 1)`, with
    both margins clipped to [-1, 1].
    """

    landmarks: list[str] = field(default_factory=list)
    weights: np.ndarray = field(default_factory=lambda: np.zeros(0))
    calibration: np.ndarray = field(default_factory=lambda: np.array([3.0, 0.0, 0.0]))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_texts: int = 6000,
    max_chars: int = 8_000_000,
    max_examples: int = 3000,
    n_landmarks: int = 512,
    cost: float = 2.0,
    passes: int = 3,
) -> ToxicityModel:
    """Fit a model on a class-balanced sample of at most `max_texts` texts and `max_chars` characters.

    `labels` has `doc_id` and `toxic` (0 or 1), for texts that are single sentences or whole documents. All sentences
    of a clean document are labelled clean. Those of a toxic one are labelled toxic if they contain a fragment that is
    far more common in toxic texts, and are otherwise excluded. Each pass uses at most `max_examples` each of toxic
    spans, their variants obfuscated by an inserted character, and additional clean spans, hardest negatives first.

    Rows with a null id, text or label are ignored, as are texts longer than half of `max_chars`. Duplicate rows count
    once. Without examples of both classes, the model gives every text the same low score.
    """
    binary_labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") != 0).alias("label")
    )
    return _train(
        collect_training_sample(docs, binary_labels, max_texts, max_chars),
        max_examples,
        n_landmarks,
        cost,
        passes,
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score`, from 0 to 1, and the text's `worst_word` if any word has a positive margin, without a shuffle.

    Two words are reported if only their combination has a positive margin, and ties go to the first word. The whole
    text is scored regardless of length, and harmless words never dilute a toxic span. Null or empty text gets the
    lowest score. Rows are scored independently, so ids may be null or duplicated. Existing `score` and `worst_word`
    columns are replaced, and all other columns are preserved.
    """
    scores = map_texts(
        "text",
        lambda: _make_scorer(model),
        "score double, worst_word string",
        BYTES_PER_BATCH,
    )
    return with_struct_fields(docs, scores)


def _make_scorer(model: ToxicityModel) -> ArrayFunction:
    table = build_case_folding_table("LM")
    expansion = LandmarkKernel(model.landmarks).expansion(model.weights)

    def score_batch(texts: pa.Array) -> pa.Array:
        spans = WordSpans(texts.to_pylist(), table)
        margins = _compute_margins(spans, expansion)
        features = _calibration_features(spans, margins)
        span_priorities = np.where(
            spans.of_one_word | (margins <= 0), margins, margins * np.finfo(float).eps
        )
        top_spans = zip(spans.first_highest(span_priorities), features[:, 0])
        worst_words = pa.array(
            (
                spans.as_written(span) if margin > 0 else None
                for span, margin in top_spans
            ),
            pa.string(),
        )
        return pa.StructArray.from_arrays(
            [_sigmoid(features @ model.calibration), worst_words],
            ["score", "worst_word"],
        )

    return score_batch


def _train(
    sample: list[tuple[str, bool]],
    max_examples: int,
    n_landmarks: int,
    cost: float,
    passes: int,
) -> ToxicityModel:
    table = build_case_folding_table("LM")
    toxic, clean = (
        _ClassSentences([text for text, label in sample if label == target], table)
        for target in (True, False)
    )
    candidate_mask, toxic_spans = toxic.suspects(
        _log_likelihood_ratios(toxic.fragment_counts(), clean.fragment_counts())
    )
    if not toxic_spans or not clean.parts:
        return ToxicityModel()

    negatives, negative_landmarks = Counter(), []
    for pass_index in range(passes):
        landmarks = [span for span, _ in toxic_spans.most_common(n_landmarks // 3 + 1)]
        if not pass_index:
            expansion = LandmarkKernel(landmarks).expansion(np.ones(len(landmarks)))
        # Hard negative mining: only clean sentences near the decision boundary affect the solution.
        hard_negatives = dict(list(clean.worst_spans(expansion).items())[:max_examples])
        negatives |= hard_negatives
        landmark_budget = (n_landmarks - len(landmarks)) * (pass_index + 1) // passes
        negative_landmarks = list(
            dict.fromkeys([*negative_landmarks, *hard_negatives])
        )[:landmark_budget]

        kernel, base_positives = LandmarkKernel(
            landmarks + negative_landmarks
        ), toxic_spans.most_common(max_examples)
        positives, whitening = (
            base_positives + _generate_obfuscations(base_positives)[:max_examples],
            kernel.whitening(),
        )
        examples, sample_weights = zip(*positives, *negatives.items())
        features = np.concatenate(
            [block @ whitening for block in kernel.blocks(list(examples))]
        )
        weights = whitening @ fit_svm(
            features,
            np.repeat([1, -1], [len(positives), len(negatives)]),
            cost * np.array(sample_weights),
        )
        expansion = kernel.expansion(weights)
        toxic_spans = toxic.worst_spans(expansion, candidate_mask)

    texts = pa.array([text for text, _ in sample], pa.string())
    span_batches = (
        WordSpans(texts[row_slice].to_pylist(), table)
        for row_slice in iter_slices(texts, BYTES_PER_BATCH)
    )
    text_features = np.concatenate(
        [
            _calibration_features(spans, _compute_margins(spans, expansion))
            for spans in span_batches
        ]
    )
    return ToxicityModel(
        kernel.landmarks,
        weights,
        _fit_logistic(text_features, np.array([label for _, label in sample])),
    )


class _ClassSentences:
    """The deduplicated sentences of one class. Each sentence is assigned to the first text that contains it."""

    def __init__(self, texts: list[str], table: np.ndarray):
        first_seen = {}
        for text_id, text in enumerate(texts):
            first_seen |= {
                sentence: text_id
                for sentence in SENTENCE_BREAK.split(text)
                if sentence not in first_seen
            }
        sentences = list(first_seen)
        self.texts = np.fromiter(first_seen.values(), np.int64)
        row_slices = iter_slices(pa.array(sentences, pa.string()), BYTES_PER_BATCH)
        self.parts = [
            (row_slice, WordSpans(sentences[row_slice], table))
            for row_slice in row_slices
        ]

    def fragment_counts(self) -> np.ndarray:
        """Count fragments by hash bucket. Repeats within a text that have the same continuation count about once."""
        counts = np.zeros(2**FRAGMENT_HASH_BITS, np.int32)
        for row_slice, spans in self.parts:
            padded = np.pad(spans.characters, (0, CONTINUATION_PATTERN[-1]))
            text_ids = self.texts[row_slice][sizes_to_group_ids(np.diff(spans.borders))]
            _, positions = np.unique(
                text_ids << 32 | hash_shape(padded, CONTINUATION_PATTERN, 32),
                return_index=True,
            )
            for pattern in FRAGMENT_PATTERNS:
                np.add.at(
                    counts,
                    hash_shape(padded, pattern, FRAGMENT_HASH_BITS)[positions],
                    np.int32(1),
                )
        return counts

    def suspects(self, log_ratios: np.ndarray) -> tuple[np.ndarray, Counter]:
        """Return a mask of the likely toxic sentences, and the counts of their highest-scoring spans.

        A sentence qualifies if its log-likelihood ratio is significant and not small relative to its text's maximum.
        """

        def score_spans(
            characters: np.ndarray, starts: np.ndarray, stops: np.ndarray
        ) -> np.ndarray:
            max_ratios = np.zeros(len(starts))
            for pattern in FRAGMENT_PATTERNS:
                sizes = (stops - starts - pattern[-1]).clip(0)
                fragment_ratios = log_ratios[
                    hash_shape(characters, pattern, FRAGMENT_HASH_BITS)
                ][concat_ranges(starts, sizes)]
                max_ratios = np.maximum(
                    max_ratios,
                    reduce_groups(
                        np.maximum, fragment_ratios, np.append(0, sizes.cumsum())
                    ),
                )
            # Among spans that contain the same fragment, prefer the shortest.
            return max_ratios * (1 - (stops - starts) / 1000)

        sentence_scores = np.concatenate(
            [[], *(self._highest(spans, score_spans)[0] for _, spans in self.parts)]
        )
        text_scores = np.zeros(self.texts.max(initial=0) + 1)
        np.maximum.at(text_scores, self.texts, sentence_scores)
        mask = sentence_scores > np.maximum(
            min(SIGNIFICANCE_THRESHOLD, np.median(text_scores) / 2),
            text_scores[self.texts] / 10,
        )
        return mask, self.worst_spans(score_spans, mask)

    def worst_spans(
        self, score_fn: SpanFunction, sentence_mask: np.ndarray | None = None
    ) -> Counter:
        """Return each sentence's highest-scoring span with the number of texts it is selected in, highest score first."""
        scored_spans = []
        for row_slice, spans in self.parts:
            scores, top_spans = self._highest(spans, score_fn)
            mask = (
                np.diff(spans.bounds) > 0
                if sentence_mask is None
                else sentence_mask[row_slice]
            )
            scored_spans += zip(
                (-scores[mask]).tolist(),
                spans.spelled(top_spans[mask]),
                self.texts[row_slice][mask].tolist(),
            )
        return Counter(span for _, span, _ in sorted(set(scored_spans)))

    @staticmethod
    def _highest(
        spans: WordSpans, score_fn: SpanFunction
    ) -> tuple[np.ndarray, np.ndarray]:
        scores = score_fn(spans.characters, spans.starts, spans.stops)
        return reduce_groups(np.maximum, scores, spans.bounds), spans.first_highest(
            scores
        )


def _log_likelihood_ratios(
    toxic_counts: np.ndarray, clean_counts: np.ndarray
) -> np.ndarray:
    """Return, per fragment, the log-likelihood ratio that it is over three times as common in toxic texts."""
    log_ratios = np.zeros(len(toxic_counts), np.float32)
    nonzero = np.flatnonzero(toxic_counts)
    observed = toxic_counts[nonzero]
    expected = (clean_counts[nonzero] + 1) * (
        3 * (toxic_counts.sum() + 1) / (clean_counts.sum() + 1)
    )
    log_ratios[nonzero] = (
        observed * np.log(observed / expected) - observed + expected
    ) * (observed > expected)
    return log_ratios


def _generate_obfuscations(
    toxic_spans: list[tuple[str, int]],
) -> list[tuple[str, float]]:
    """Return weighted variants of each span, with an underscore or a space inserted at each interior position."""
    return [
        (span[:i] + char + span[i:], OBFUSCATION_WEIGHT * count / (2 * len(span) - 6))
        for span, count in toxic_spans
        for i in range(2, len(span) - 1)
        for char in "_ "
    ]


def _compute_margins(spans: WordSpans, expansion: SpanFunction) -> np.ndarray:
    return expansion(spans.characters, spans.starts, spans.stops) + BASELINE_MARGIN


def _calibration_features(spans: WordSpans, margins: np.ndarray) -> np.ndarray:
    """Return the calibration features of each text: its top two margins, clipped, and an intercept term."""
    return np.column_stack(
        [
            spans.two_highest(margins, BASELINE_MARGIN).clip(max=1),
            np.ones(len(spans.bounds) - 1),
        ]
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _fit_logistic(features: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Fit Platt scaling, regularized towards using only the highest margin. Margin weights are kept non-negative."""
    prior = weights = ToxicityModel().calibration
    hessian_bound = features.T @ features / 4 + np.eye(3)
    for _ in range(500):
        weights = weights - np.linalg.solve(
            hessian_bound,
            features.T @ (_sigmoid(features @ weights) - targets) + weights - prior,
        )
    return np.maximum(weights, [0, 0, -np.inf])
