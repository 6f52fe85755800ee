"""Select documents that resemble a target corpus using importance resampling (Xie et al., 2023).

Word n-grams are hashed into buckets. Each bucket's gain is the log ratio of its target and corpus frequencies, and a
document's weight is the sum of its features' gains, read from a single lookup array. Taking the top weights after
adding Gumbel noise samples without replacement. The cutoff is found by bisection, so only sampled rows are sorted.
Weights and noise are fixed-point integers (thousandths), so sums do not depend on evaluation order.
"""

import math
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomledger.llm.batches import (
    Words,
    sizes_to_offsets,
    map_texts,
    concat_ranges,
    reduce_groups,
    iter_slices,
    split_words,
)
from roomledger.llm.frames import stage, text_or_empty, with_struct_fields

UNITS = 1000
MAX_BUCKETS = 2**20
BISECTION_STEPS_PER_JOB = 5

# Every non-alphanumeric ASCII character is a word separator.
SEPARATOR_TO_SPACE_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)


@dataclass(frozen=True)
class FeatureHasher:
    """Hashes space-joined word n-grams of length 1 to `longest_run` into `buckets` buckets using CRC-32.

    A word is a sequence of ASCII letters, digits and non-ASCII characters. Only A-Z are lowercased.
    """

    longest_run: int = 1
    buckets: int = 10_000

    def __post_init__(self):
        if self.longest_run < 1 or not 1 <= self.buckets <= MAX_BUCKETS:
            raise ValueError(
                f"longest_run must be positive, and buckets from 1 to {MAX_BUCKETS}"
            )

    def of(self, words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each n-gram length, yield the bucket of every n-gram and the per-text offsets into that array."""
        tokens = words.values.cast(pa.large_binary())
        separator = pa.scalar(b" ", pa.large_binary())
        for n in range(1, self.longest_run + 1):
            counts = (np.diff(words.bounds) - n + 1).clip(0)
            ngrams = tokens
            if n > 1:
                starts = concat_ranges(words.bounds[:-1], counts)
                ngrams = pc.binary_join_element_wise(
                    *(tokens.take(starts + i) for i in range(n)), separator
                )
            encoded = ngrams.dictionary_encode()
            checksums = np.fromiter(
                map(zlib.crc32, encoded.dictionary.to_numpy(zero_copy_only=False)),
                np.int64,
            )
            yield (checksums % self.buckets)[
                encoded.indices.to_numpy()
            ], sizes_to_offsets(counts)


@dataclass(frozen=True)
class ImportanceModel:
    """A feature hasher and each bucket's contribution to a document's importance weight."""

    features: FeatureHasher
    gains: np.ndarray


def fit_importance(
    docs: DataFrame, target: DataFrame, hasher: FeatureHasher = FeatureHasher()
) -> ImportanceModel:
    """Fit per-bucket log frequency ratios between the `text` of `target` and `docs`, with add-one smoothing.

    Null and empty texts have no features, and duplicate rows are all counted. Empty input has a uniform distribution.
    """
    corpus_counts, target_counts = (
        _count_buckets(df, hasher) + 1.0 for df in (docs, target)
    )
    ratios = target_counts * corpus_counts.sum() / (corpus_counts * target_counts.sum())
    return ImportanceModel(
        hasher,
        np.array([math.floor(UNITS * math.log(ratio)) for ratio in ratios], np.int64),
    )


def add_importance_weights(docs: DataFrame, model: ImportanceModel) -> DataFrame:
    """Add `n_words`, `n_features` and `weight` columns without a shuffle. Texts are never truncated.

    All three are 0 for a null or empty text. Rows are scored independently, so ids may be null or duplicated. Existing
    columns with these names are overwritten, and all others are preserved.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        words, (counts, weights) = _tokenize(texts), np.zeros((2, len(texts)), np.int64)
        for buckets, offsets in model.features.of(words):
            counts += np.diff(offsets)
            weights += reduce_groups(np.add, model.gains[buckets], offsets)
        return pa.StructArray.from_arrays(
            [np.diff(words.bounds), counts, weights],
            ["n_words", "n_features", "weight"],
        )

    return with_struct_fields(
        docs,
        map_texts(
            "text", lambda: score_batch, "n_words long, n_features long, weight long"
        ),
    )


def sample_by_weight(
    weighted_df: DataFrame, *, percent: int = 10, min_words: int = 20, seed: int = 2024
) -> DataFrame:
    """Sample `percent` (rounded down) of the `add_importance_weights` rows that have at least `min_words` words.

    Returns every row's `doc_id`, `n_words`, `n_features`, `weight`, `score` and `rank`. The score is the weight plus
    noise derived from the seed and id. Sampled rows are ranked from 1 by descending score, with ties going to the
    smaller id; all other rows have a null rank.

    A null id gets the same noise as an empty string and loses ties. Duplicate rows are sampled and ranked separately,
    so the sample size is always exact. Empty input gives empty output, and other columns are ignored.
    """
    if not 0 <= percent <= 100:
        raise ValueError("percent must be from 0 to 100")
    columns = [F.col("doc_id").cast("long"), "n_words", "n_features", "weight"]
    scored = weighted_df.select(*columns).withColumn(
        "score", F.col("weight") + _gumbel_noise(seed)
    )
    # Materialize the row ids so they stay stable and distinguish duplicate rows in later jobs.
    staged = stage(scored.withColumn("row", F.monotonically_increasing_id()))
    order = [-F.col("score"), F.coalesce("doc_id", F.lit(2**63 - 1)), F.col("row")]
    is_eligible = F.coalesce(F.col("n_words") >= min_words, F.lit(False))
    candidates = staged.filter(is_eligible)
    is_sampled = is_eligible & top_n_condition(
        candidates, order, percent * candidates.count() // 100
    )
    ranked = _add_global_rank(staged.filter(is_sampled), order).select(
        *scored.columns, "rank"
    )
    return ranked.unionByName(
        staged.filter(~is_sampled).drop("row"), allowMissingColumns=True
    )


def filter_sampled(docs: DataFrame, sample_df: DataFrame) -> DataFrame:
    """Return the documents whose id was ranked by `sample_by_weight`, with columns unchanged. Null ids never match."""
    sampled_ids = sample_df.filter(F.col("rank").isNotNull()).select("doc_id")
    return docs.join(sampled_ids, docs["doc_id"] == sampled_ids["doc_id"], "left_semi")


def top_n_condition(df: DataFrame, order: Sequence[Column], n: int) -> Column:
    """Return a predicate matching exactly the first `n` rows. `order` must be integer columns forming a unique key."""
    if not n:
        return F.lit(False)
    key, *tiebreakers = order
    cutoff, n_below, n_at_or_below = _bisect_cutoff(df, key, n)
    if n_at_or_below <= n:
        return key <= cutoff
    return (key < cutoff) | (key == cutoff) & top_n_condition(
        df.filter(key == cutoff), tiebreakers, n - n_below
    )


def _bisect_cutoff(df: DataFrame, key: Column, n: int) -> tuple[int, int, int]:
    """Return a cutoff covering the first `n` rows, the row count known to be below it, and the count at or below it.

    Each Spark job runs several bisection steps at once by counting the rows up to every midpoint they could visit.
    """
    (low, high, n_at_or_below), n_below = (
        df.agg(F.min(key), F.max(key), F.count("*")).first(),
        0,
    )
    while n_at_or_below > n and low < high:
        n_intervals = 2**BISECTION_STEPS_PER_JOB
        midpoints = sorted(
            {low + (high - low) * i // n_intervals for i in range(1, n_intervals)}
        )
        counts = df.agg(
            *(F.count_if(key <= midpoint) for midpoint in midpoints)
        ).first()
        for midpoint, count in zip(midpoints, counts):
            if count >= n:
                high, n_at_or_below = midpoint, count
                break
            low, n_below = midpoint + 1, count
    return high, n_below, n_at_or_below


def _add_global_rank(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Add `rank` by sorting range partitions, one per task, and offsetting each by the sizes of those before it."""
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    indexed = stage(
        sorted_df.withColumns(
            {"range": F.spark_partition_id(), "place": F.monotonically_increasing_id()}
        )
    )
    sizes = indexed.groupBy("range").agg(
        F.count("*").alias("size"), F.max("place").alias("last")
    )
    offsets = sizes.select(
        "range",
        (F.sum("size").over(Window.orderBy("range")) - F.col("last")).alias("shift"),
    )
    return indexed.join(F.broadcast(offsets), "range").withColumn(
        "rank", F.col("place") + F.col("shift")
    )


def _gumbel_noise(seed: int) -> Column:
    digest = F.sha2(
        F.concat_ws("", F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256
    )
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2**32
    return F.floor(-UNITS * F.log(-F.log(uniform)))


def _tokenize(texts: pa.Array) -> Words:
    lowered = pc.ascii_lower(texts)
    *layout_buffers, data_buffer = lowered.buffers()
    normalized = pa.py_buffer(
        data_buffer.to_pybytes().translate(SEPARATOR_TO_SPACE_TABLE)
    )
    return split_words(
        pa.Array.from_buffers(
            lowered.type,
            len(lowered),
            [*layout_buffers, normalized],
            offset=lowered.offset,
        )
    )


def _count_buckets(df: DataFrame, hasher: FeatureHasher) -> np.ndarray:
    """Count features per bucket. Map-side aggregation limits the shuffle to one row per bucket per task."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(hasher.buckets, np.int64)
        for texts in (
            batch["text"][text_slice]
            for batch in batches
            for text_slice in iter_slices(batch["text"])
        ):
            for buckets, _ in hasher.of(_tokenize(texts)):
                counts += np.bincount(buckets, minlength=hasher.buckets)
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = df.select(
        F.make_valid_utf8(text_or_empty()).alias("text")
    ).mapInArrow(count_partition, "bucket long, count long")
    totals = np.zeros(hasher.buckets, np.int64)
    for bucket, total in partial_counts.groupBy("bucket").sum("count").collect():
        totals[bucket] = total
    return totals
