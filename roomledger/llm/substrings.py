"""Substring deduplication: remove passages that occur in an earlier document, using difference-cover anchors.

Every residue modulo the period is the difference of two members of a difference cover. So wherever a passage
starts in two documents, both reach a cover position after the same number of words, fewer than the period.
Hashing short anchors at only those positions (3 in 7 by default) therefore detects every duplicate window, and only
the windows around a shared anchor have to be compared.

A passage may occur in any number of documents, so their ids are never collected. Each digest is aggregated to one
row, with map-side partial aggregation, and joined back to at most one document: an anchor to its document if it is
unique, and a window to the first document that contains it. All other documents treat the missing match as a duplicate.
"""

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from roomledger.llm.batches import (
    sizes_to_offsets,
    sizes_to_group_ids,
    iter_slices,
    split_words,
)
from roomledger.llm.frames import stage, text_or_empty
from roomledger.sources.files import Scratch

ANCHORS_SCHEMA = "doc_id long, digest long, start int"
WINDOWS_SCHEMA = "doc_id long, digest long, check int"
RESULT_SCHEMA = "doc_id long, text string, n_words long, n_removed long"

BatchFunction = Callable[[pa.RecordBatch], pa.RecordBatch]


def difference_cover(period: int) -> tuple[int, ...]:
    """Return a smallest set of residues whose pairwise differences cover every residue modulo `period`."""
    candidates = (
        (0, *rest)
        for size in range(period)
        for rest in combinations(range(1, period), size)
    )
    return next(
        cover
        for cover in candidates
        if len({(a - b) % period for a in cover for b in cover}) == period
    )


def remove_repeated_passages(
    docs: DataFrame, *, window: int = 13, period: int = 7
) -> DataFrame:
    """Remove every word in a run of `window` words that also occurs in a document with a smaller id.

    Returns `doc_id`, `text` (the remaining words, joined by single spaces), `n_words` and `n_removed` for each row.
    Words are split on ASCII whitespace, and runs are compared on the original input using 96-bit digests. A longer
    `period` gives fewer but shorter anchors, which more documents share by chance; it doesn't change the result.

    Null text is treated as empty. Rows with the same id count as one document and are not deduplicated against each
    other, and rows with a null id are excluded from matching. Texts of any length are processed whole and shuffled at
    most once. Empty input gives empty output. Other columns are ignored.
    """
    if not 1 <= period <= min(window, 32):
        raise ValueError("period must be at least 1, and at most the window and 32")
    anchor_length = window - period + 1
    cover_mask = np.isin(np.arange(period), difference_cover(period))

    def hash_anchors(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = _HashedTexts(batch)
        starts = texts.starts(anchor_length, cover_mask)
        return texts.sightings(
            starts, anchor_length, start=starts - texts.bounds[texts.rows[starts]]
        )

    def find_candidate_starts(texts: _HashedTexts) -> np.ndarray:
        anchor_starts = texts.starts(anchor_length, cover_mask)
        window_starts = texts.starts(window)
        shared_starts = anchor_starts[~texts.listed("lone_anchors")[anchor_starts]]
        return window_starts[
            texts.covered(shared_starts - period + 1, period)[window_starts]
        ]

    def hash_windows(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = _HashedTexts(batch)
        starts = find_candidate_starts(texts)
        return texts.sightings(
            starts, window, check=texts.digests(starts, window, half=1) >> 32
        )

    def remove_duplicates(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = _HashedTexts(batch)
        duplicate_starts = texts.not_among(
            find_candidate_starts(texts), window, "own_windows"
        )
        return texts.without(texts.covered(duplicate_starts, window))

    docs = docs.select("doc_id", text_or_empty().alias("text"))
    # A redundant cast leaves an alias in only one of the two uses below, so Spark no longer sees that they are equal.
    if docs.schema[0].dataType != LongType():
        docs = docs.withColumn("doc_id", F.col("doc_id").cast("long"))
    keyed_docs = docs.filter(F.col("doc_id").isNotNull())
    null_id_docs = docs.filter(F.col("doc_id").isNull())
    unique_anchors = stage(
        _find_unique_anchors(
            _map_batch_slices(keyed_docs, hash_anchors, ANCHORS_SCHEMA), keyed_docs
        )
    )
    # Both uses of this join are in one plan, so that they reuse the same shuffle of the texts.
    with_anchors = keyed_docs.join(unique_anchors, "doc_id", "left")
    with_windows = with_anchors.join(
        _find_first_seen_windows(
            _map_batch_slices(with_anchors, hash_windows, WINDOWS_SCHEMA)
        ),
        "doc_id",
        "left",
    )
    return _map_batch_slices(
        with_windows.unionByName(null_id_docs, allowMissingColumns=True),
        remove_duplicates,
        RESULT_SCHEMA,
    )


def _find_unique_anchors(anchors: DataFrame, docs: DataFrame) -> DataFrame:
    """Return, per document, the start positions of the anchors that occur nowhere else.

    An id with several rows is excluded, since a position could refer to any of its texts. All its windows are compared.
    """
    anchor_counts = anchors.groupBy("digest").agg(
        F.count("*").alias("sightings"),
        F.min("doc_id").alias("doc_id"),
        F.min("start").alias("start"),
    )
    unique_anchors = (
        anchor_counts.filter("sightings = 1")
        .groupBy("doc_id")
        .agg(F.collect_list("start").alias("lone_anchors"))
    )
    return unique_anchors.join(
        docs.groupBy("doc_id").count().filter("count > 1"), "doc_id", "left_anti"
    )


def _find_first_seen_windows(windows: DataFrame) -> DataFrame:
    """Return, per document, the digests of its windows that occur in no earlier document."""
    first_seen = windows.groupBy("digest", "check").agg(F.min("doc_id").alias("doc_id"))
    return first_seen.groupBy("doc_id").agg(
        F.collect_list("digest").alias("own_windows")
    )


def _map_batch_slices(
    docs: DataFrame, batch_fn: BatchFunction, schema: str
) -> DataFrame:
    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            batch_fn(batch[row_slice])
            for batch in batches
            for row_slice in iter_slices(batch["text"])
        )

    return docs.mapInArrow(map_batches, schema)


class _HashedTexts:
    """The flattened words of a batch of documents, each with a 128-bit hash stored as two 64-bit halves."""

    def __init__(self, batch: pa.RecordBatch):
        self.batch = batch
        self.words, self.bounds = split_words(batch["text"])
        self.rows = sizes_to_group_ids(np.diff(self.bounds))
        encoded = self.words.cast(pa.large_binary()).dictionary_encode()
        hashes = b"".join(
            map(
                xxhash.xxh3_128_digest,
                encoded.dictionary.to_numpy(zero_copy_only=False),
            )
        )
        self.halves = [
            half[encoded.indices.to_numpy()]
            for half in np.frombuffer(hashes, np.uint64).reshape(-1, 2).T
        ]

    def starts(self, length: int, cover_mask: np.ndarray | None = None) -> np.ndarray:
        """Return the starts of `length`-word n-grams in documents with an id, optionally only at cover positions."""
        positions = np.arange(len(self.words))
        has_id = self.batch["doc_id"].is_valid().to_numpy(zero_copy_only=False)
        is_valid = positions + length <= np.where(has_id, self.bounds[1:], 0)[self.rows]
        if cover_mask is not None:
            is_valid &= cover_mask[
                (positions - self.bounds[self.rows]) % len(cover_mask)
            ]
        return positions[is_valid]

    def digests(self, starts: np.ndarray, length: int, half: int = 0) -> np.ndarray:
        digests = np.zeros(len(starts), np.uint64)
        for offset in range(length):
            digests ^= digests >> np.uint64(29)
            digests *= np.uint64(0x9E3779B97F4A7C15)
            digests += self.halves[half][offset:][starts]
        return digests.view(np.int64)

    def listed(self, column: str) -> np.ndarray:
        """Return a mask of the words whose position in their text is in that row's list column."""
        positions, row_indices = self._elements(column)
        mask = np.zeros(len(self.words), bool)
        mask[self.bounds[row_indices] + positions] = True
        return mask

    def not_among(self, starts: np.ndarray, length: int, column: str) -> np.ndarray:
        """Return the starts whose digest is not in their own row's list column."""
        digests, row_indices = self._elements(column)
        is_listed = pc.is_in(
            self.digests(starts, length) + self.rows[starts],
            value_set=pa.array(digests + row_indices),
        )
        return starts[~is_listed.to_numpy(zero_copy_only=False)]

    def covered(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Return a mask of the words in any range `[start, start + length)`."""
        size = len(self.words) + 1
        deltas = np.bincount(starts.clip(0), minlength=size) - np.bincount(
            starts + length, minlength=size
        )
        return np.cumsum(deltas[:-1]) > 0

    def sightings(
        self, starts: np.ndarray, length: int, **int_columns: np.ndarray
    ) -> pa.RecordBatch:
        """Build one row per start with its document id, the digest of `length` words, and `int_columns` as int32."""
        columns = {
            "doc_id": self.batch["doc_id"].take(self.rows[starts]),
            "digest": self.digests(starts, length),
        }
        return pa.record_batch(
            columns
            | {name: values.astype(np.int32) for name, values in int_columns.items()}
        )

    def without(self, remove_mask: np.ndarray) -> pa.RecordBatch:
        offsets = sizes_to_offsets(~remove_mask)[self.bounds]
        word_counts = np.diff(self.bounds)
        remaining_words = pa.ListArray.from_arrays(
            offsets.astype(np.int32), self.words.filter(~remove_mask).cast(pa.string())
        )
        columns = [
            self.batch["doc_id"],
            pc.binary_join(remaining_words, " "),
            word_counts,
            word_counts - np.diff(offsets),
        ]
        return pa.record_batch(
            columns, names=["doc_id", "text", "n_words", "n_removed"]
        )

    def _elements(self, column: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened elements of a list column and the row index of each."""
        lists = self.batch[column]
        return lists.flatten().to_numpy(), sizes_to_group_ids(
            pc.list_value_length(lists).fill_null(0).to_numpy()
        )
