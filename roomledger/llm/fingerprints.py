"""Weighted MinHash document fingerprints using consistent weighted sampling (Ioffe, 2010).

Each text is treated as a set of weighted terms. For each sample, two gamma variates and one uniform variate are
derived from each term's hash, so they are identical across texts. These map the term's weight to a quantized step and
a priority, and the sample is the (term, step) pair with the minimum priority. The probability that two texts agree on
a sample equals their generalized Jaccard similarity: the sum of the per-term minimum weights divided by the sum of
the per-term maximum weights.
"""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomledger.llm.batches import (
    limit_arrow_batch_size,
    sizes_to_group_ids,
    reduce_groups,
    releasing_memory,
    iter_slices,
    split_words,
)
from roomledger.llm.frames import temp_column_name

SAMPLE_BITS = 31
# Small enough for the random variates to fit in the CPU cache.
TERM_BATCH_SIZE = 2**13


@dataclass(frozen=True)
class SamplingConfig:
    """Parameters for consistent weighted sampling.

    Terms are lowercased words split on ASCII whitespace, and `weigh` maps their counts to positive weights. The
    default log weighting prevents stop words from making all texts in a language look similar. Similarity estimates
    have a standard error of at most 0.5 / sqrt(`samples`). Fingerprints are only comparable under the same config.
    """

    samples: int = 64
    seed: int = 0
    weigh: Callable[[np.ndarray], np.ndarray] = np.log1p

    def __post_init__(self):
        if self.samples < 1:
            raise ValueError("samples must be positive")

    def fingerprints(self, texts: pa.Array) -> np.ndarray:
        """Return one row of samples per text. Texts and (term, count) pairs are deduplicated before sampling."""
        encoded = texts.dictionary_encode()
        term_hashes, counts, pair_indices, bounds = _count_terms(encoded.dictionary)
        log_weights = np.log(self.weigh(counts))
        sample_keys = np.empty(len(term_hashes), np.uint64)
        min_keys = np.empty((len(encoded.dictionary), self.samples), np.uint64)
        for sample_index in range(self.samples):
            salt = np.uint64(
                xxhash.xxh3_64_intdigest(f"{self.seed}:{sample_index}".encode())
            )
            for batch in (
                slice(start, start + TERM_BATCH_SIZE)
                for start in range(0, len(term_hashes), TERM_BATCH_SIZE)
            ):
                sample_keys[batch] = _compute_sample_keys(
                    term_hashes[batch] ^ salt, log_weights[batch]
                )
            min_keys[:, sample_index] = reduce_groups(
                np.minimum, sample_keys[pair_indices], bounds
            )
        return (min_keys & 2**SAMPLE_BITS - 1).astype(np.int32)[
            encoded.indices.to_numpy()
        ]


def add_fingerprints(
    docs: DataFrame,
    config: SamplingConfig = SamplingConfig(),
    *,
    columns: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add a `fingerprint` column of samples computed from the full `text`, without truncation or a shuffle.

    To fingerprint other columns, or several in one pass, pass `columns` as a mapping from input to output column names.

    A fingerprint depends only on its text. Null, empty and whitespace-only texts get all zeros, so they match each
    other and no other text. Rows are processed independently, so ids may be null or duplicated, and empty input gives
    empty output. Existing columns are preserved, except that output columns are overwritten if present.
    """
    columns = columns or {"text": "fingerprint"}

    @releasing_memory
    def compute_fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in (batch.flatten().fill_null("") for batch in batches):
            samples = np.concatenate(
                [config.fingerprints(texts[chunk]) for chunk in iter_slices(texts)]
            )
            yield _to_list_array(
                _to_list_array(pa.array(samples.ravel()), config.samples), len(columns)
            )

    limit_arrow_batch_size(docs.sparkSession)
    texts = F.array(
        *(F.make_valid_utf8(docs[input_col].cast("string")) for input_col in columns)
    )
    temp_col = temp_column_name()
    result_df = docs.withColumn(
        temp_col,
        F.arrow_udf(compute_fingerprints, "array<array<int>>").asNondeterministic()(
            texts
        ),
    )
    return result_df.withColumns(
        {
            output_col: result_df[temp_col][i]
            for i, output_col in enumerate(columns.values())
        }
    ).drop(temp_col)


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching samples in two fingerprints, from 0 to 1, or null if either is null."""
    return F.array_size(
        F.array_remove(F.zip_with(left, right, lambda a, b: a == b), False)
    ) / F.array_size(left)


def _to_list_array(values: pa.Array, size: int) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(0, len(values) + 1, size, dtype=np.int32), values
    )


def _count_terms(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Count the terms in each text.

    Return the hashes and counts of the distinct (term, count) pairs, the flattened indices of each text's pairs, and
    the offsets that delimit each text within those indices.
    """
    words, bounds = split_words(pc.utf8_lower(texts))
    encoded = words.cast(pa.large_binary()).dictionary_encode()
    hashes = np.fromiter(
        map(
            xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)
        ),
        np.uint64,
    )
    text_term_keys, counts = np.unique(
        sizes_to_group_ids(np.diff(bounds)) << 32 | encoded.indices.to_numpy(),
        return_counts=True,
    )
    text_ids, term_ids = np.divmod(text_term_keys, 2**32)
    pair_keys, pair_indices = np.unique(counts << 32 | term_ids, return_inverse=True)
    counts, term_ids = np.divmod(pair_keys, 2**32)
    return (
        hashes[term_ids],
        counts,
        pair_indices,
        np.searchsorted(text_ids, np.arange(len(texts) + 1)),
    )


def _splitmix64(state: np.ndarray) -> np.ndarray:
    """Apply one step of the SplitMix64 generator."""
    state = state + np.uint64(0x9E3779B97F4A7C15)
    state = (state ^ state >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    state = (state ^ state >> 27) * np.uint64(0x94D049BB133111EB)
    return state ^ state >> 31


def _compute_sample_keys(
    term_hashes: np.ndarray, log_weights: np.ndarray
) -> np.ndarray:
    """Return a sort key per term, with its priority in the high bits and a hash of (term, step) in the low bits."""
    first_bits = _splitmix64(term_hashes)
    second_bits = _splitmix64(first_bits)
    # The scale determines the ranking among all terms of a long text, so its uniform variates get higher precision.
    uniform16 = (first_bits.view(np.uint16) + 0.5).reshape(-1, 4).T / 2**16
    uniform32 = (second_bits.view(np.uint32) + 0.5).reshape(-1, 2).T / 2**32
    width = -np.log(uniform16[0] * uniform16[1])
    scale = -np.log(uniform32[0] * uniform32[1])
    offset = uniform16[2]
    step = np.floor(log_weights / width + offset)
    priority = (scale * np.exp(width * (offset - step - 1))).astype(np.float32)
    sample_hash = (first_bits + step.astype(np.int64).view(np.uint64)) * np.uint64(
        0x9E3779B97F4A7C15
    ) >> 64 - SAMPLE_BITS
    return priority.view(np.uint32).astype(np.uint64) << 32 | sample_hash
