"""Language identification by averaged embeddings of hashed subwords and a linear softmax (Joulin et al., 2017)."""

from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomledger.llm.batches import (
    ArrayFunction,
    WordCache,
    sizes_to_offsets,
    hash_char_ngrams,
    map_texts,
    sizes_to_group_ids,
    concat_ranges,
    reduce_groups,
    normalize_words,
    split_words,
)
from roomledger.llm.frames import collect_training_sample, with_struct_fields

UNDETERMINED = "und"
MIN_SCORE = 0.6
SUBWORD_SHAPES = [tuple(range(length)) for length in (1, 2, 3, 4)]
HASH_BITS = 18
MAX_SNIPPET_LENGTH = 16
SNIPPETS_PER_DRAW = 2048
SNIPPETS_PER_STEP = 8
WORD_BATCH_SIZE = 2**18


@dataclass(frozen=True)
class LanguageModel:
    """Linear classifier with logits `mean(subword embeddings) @ weights`, scaled by `scale * n_subwords ** growth`."""

    languages: list[str]
    embeddings: np.ndarray
    weights: np.ndarray
    seen: np.ndarray
    scale: float = 1.0
    growth: float = 0.0
    min_familiar: float = 0.0


def fit_language_model(
    docs: DataFrame,
    *,
    max_texts: int = 4000,
    max_chars: int = 8_000_000,
    dimensions: int = 16,
    draws_per_language: int = 3,
    learning_rate: float = 0.5,
) -> LanguageModel:
    """Train on `text` and `lang` from a sample of at most `max_texts` documents and `max_chars` characters.

    For each language, 80% of the texts are used for training, in draws of 2,048 short snippets. The rest are held out
    to calibrate the scores and set the minimum subword coverage (the fraction of a text's subwords seen in training).
    Rows with a null id, text or `lang` are ignored, texts are deduplicated, and very long texts are truncated to their
    middle section. With no training examples, `languages` is empty and every text is classified as undetermined.
    """
    labels = docs.select("doc_id", F.col("lang").cast("string").alias("label"))
    sample = sorted(
        collect_training_sample(docs, labels, max_texts, max_chars, snippets=True),
        key=lambda row: row[1],
    )
    texts = pa.array([text for text, _ in sample], pa.string())
    has_letter = _has_letter(texts)
    languages, classes = np.unique(
        np.array([label for _, label in sample])[has_letter], return_inverse=True
    )
    texts = texts.filter(has_letter)
    held_out = (np.arange(len(classes)) - np.searchsorted(classes, classes)) % 5 == 4

    embeddings, weights, seen = _train_sgd(
        texts.filter(~held_out),
        classes[~held_out],
        dimensions,
        draws_per_language * len(languages),
        learning_rate,
    )
    if len(languages) < dimensions:
        # Fold the weights into the embeddings to get the same linear map with fewer columns.
        embeddings = embeddings @ weights
        weights = np.eye(len(languages))
    model = LanguageModel(languages.tolist(), embeddings, weights, seen)
    return (
        _calibrate_model(model, texts.filter(held_out), classes[held_out])
        if held_out.any()
        else model
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, *, min_score: float = MIN_SCORE
) -> DataFrame:
    """Add `lang_pred`, its calibrated probability `score`, and `rejected`, using the full text and no shuffle.

    A text is rejected if its score is below `min_score` or too few of its subwords were seen in training. Null texts
    and texts without letters are labelled "und", score 0 and are rejected. Ties are broken by language name. Rows are
    processed independently, so ids may be null or duplicated. Existing columns with the three output names are
    overwritten; all others are preserved.
    """
    return with_struct_fields(docs, _predict_language(model, min_score))


def drop_rejected(
    docs: DataFrame, model: LanguageModel, *, min_score: float = MIN_SCORE
) -> DataFrame:
    """Filter out the rows that `identify_languages` rejects, leaving the schema unchanged.

    Raises `ValueError` if the model has no languages and any text contains a letter, since every row would be dropped.
    """
    if not model.languages and not drop_texts_without_letters(docs).isEmpty():
        raise ValueError(
            "the model knows no language and would drop every document; fit it on rows that have a lang"
        )
    return docs.filter(~_predict_language(model, min_score).rejected)


def drop_texts_without_letters(docs: DataFrame) -> DataFrame:
    """Keep the rows whose text contains a letter. The others would be rejected by any model."""
    return docs.filter(F.col("text").rlike(r"\p{L}"))


def _predict_language(model: LanguageModel, min_score: float) -> Column:
    def make_predictor() -> ArrayFunction:
        cache = _build_word_cache(model)
        labels = pa.array([UNDETERMINED, *model.languages])

        def predict(texts: pa.Array) -> pa.Array:
            logits, coverage, n_subwords = _compute_mean_logits(texts, model, cache)
            probs = (
                _softmax(logits * model.scale * n_subwords**model.growth)
                * _has_letter(texts)[:, None]
            )
            probs = np.column_stack([np.zeros(len(texts)), probs])
            best, scores = probs.argmax(1), probs.max(1)
            rejected = (
                (best == 0) | (scores < min_score) | (coverage < model.min_familiar)
            )
            return pa.StructArray.from_arrays(
                [labels.take(best), scores, rejected],
                ["lang_pred", "score", "rejected"],
            )

        return predict

    return map_texts(
        "text", make_predictor, "lang_pred string, score double, rejected boolean"
    )


def _has_letter(texts: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(1, keepdims=True, initial=-np.inf))
    return exp_logits / exp_logits.sum(1, keepdims=True)


def _hash_subwords(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of subword hashes, ordered by word, and each word's offsets into it."""
    tokens, offsets = normalize_words(words)
    token_idx, hashes = map(
        np.concatenate, zip(*hash_char_ngrams(tokens, SUBWORD_SHAPES, HASH_BITS))
    )
    return (
        hashes[token_idx.argsort(kind="stable")],
        sizes_to_offsets(np.bincount(token_idx, minlength=len(tokens)))[offsets],
    )


def _build_word_cache(model: LanguageModel) -> WordCache:
    """Build a cache of each word's summed subword embeddings, followed by its seen and total subword counts."""
    table = np.column_stack(
        [model.embeddings, model.seen, np.ones_like(model.seen)]
    ).astype(np.float32)

    def sum_embeddings(words: pa.Array) -> pa.Array:
        hashes, offsets = _hash_subwords(words)
        return pa.FixedSizeListArray.from_arrays(
            reduce_groups(np.add, table[hashes], offsets).ravel(), table.shape[1]
        )

    return WordCache(sum_embeddings)


def _compute_mean_logits(
    texts: pa.Array, model: LanguageModel, cache: WordCache
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's unscaled logits, subword coverage and subword count (as a column vector)."""
    words, offsets = split_words(texts)
    sums = np.zeros((len(texts), model.embeddings.shape[1] + 2))
    for start in range(0, len(words), WORD_BATCH_SIZE):
        vectors = (
            cache(words[start : start + WORD_BATCH_SIZE])
            .flatten()
            .to_numpy()
            .reshape(-1, sums.shape[1])
        )
        sums += reduce_groups(
            np.add, vectors.astype(np.float64), (offsets - start).clip(0, len(vectors))
        )
    n_subwords = sums[:, -1:].clip(1)
    return (
        sums[:, :-2] / n_subwords @ model.weights,
        sums[:, -2] / n_subwords[:, 0],
        n_subwords,
    )


def _train_sgd(
    texts: pa.Array,
    classes: np.ndarray,
    dimensions: int,
    n_draws: int,
    learning_rate: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run stochastic gradient descent on class-balanced samples of snippets. `texts` must be sorted by class."""
    rng = np.random.default_rng(0)
    class_sizes = np.bincount(classes)
    embeddings = (
        2 * rng.random((2**HASH_BITS, dimensions), np.float32) - 1
    ) / dimensions
    weights = np.zeros((dimensions, len(class_sizes)), np.float32)
    seen = np.zeros(2**HASH_BITS, bool)
    words, text_offsets = split_words(texts)
    for draw in range(n_draws):
        targets = rng.integers(len(class_sizes), size=SNIPPETS_PER_DRAW)
        text_idx = sizes_to_offsets(class_sizes)[targets] + rng.integers(
            class_sizes[targets]
        )
        starts = rng.integers(text_offsets[text_idx], text_offsets[text_idx + 1])
        lengths = np.minimum(
            rng.integers(MAX_SNIPPET_LENGTH, size=len(starts)) + 1,
            text_offsets[text_idx + 1] - starts,
        )
        hashes, word_offsets = _hash_subwords(
            words.take(concat_ranges(starts, lengths))
        )
        snippet_offsets, seen[hashes] = word_offsets[sizes_to_offsets(lengths)], True
        for batch_start in range(0, SNIPPETS_PER_DRAW, SNIPPETS_PER_STEP):
            offsets = snippet_offsets[batch_start : batch_start + SNIPPETS_PER_STEP + 1]
            batch_hashes = hashes[offsets[0] : offsets[-1]]
            sizes = np.diff(offsets)
            inv_sizes = 1 / sizes.clip(1)[:, None].astype(np.float32)
            hidden = (
                reduce_groups(np.add, embeddings[batch_hashes], offsets - offsets[0])
                * inv_sizes
            )
            errors = _softmax(hidden @ weights)
            errors[
                np.arange(len(sizes)),
                targets[batch_start : batch_start + SNIPPETS_PER_STEP],
            ] -= 1
            errors *= learning_rate * (
                1 - (draw + batch_start / SNIPPETS_PER_DRAW) / n_draws
            )
            np.subtract.at(
                embeddings,
                batch_hashes,
                (errors @ weights.T * inv_sizes)[sizes_to_group_ids(sizes)],
            )
            weights -= hidden.T @ errors
    return embeddings * seen[:, None], weights, seen


def _calibrate_model(
    model: LanguageModel, texts: pa.Array, classes: np.ndarray
) -> LanguageModel:
    """Fit length-dependent temperature scaling and set the minimum subword coverage to 75% of its 1st percentile."""
    logits, coverage, n_subwords = _compute_mean_logits(
        texts, model, _build_word_cache(model)
    )
    # Label smoothing prevents overconfidence when a small sample has no misclassifications.
    smoothing = 1 / (len(classes) + 2)
    targets = np.eye(len(model.languages))[classes] * (1 - smoothing) + smoothing / len(
        model.languages
    )

    def loss(params: tuple[float, float]) -> float:
        return -(
            targets
            * np.log(_softmax(logits * params[0] * n_subwords ** params[1]) + 1e-300)
        ).sum()

    scale, growth = min(
        product(np.geomspace(0.01, 10, 31), np.linspace(0, 0.5, 6)), key=loss
    )
    return replace(
        model,
        scale=scale,
        growth=growth,
        min_familiar=0.75 * np.quantile(coverage, 0.01),
    )
