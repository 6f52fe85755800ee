"""Find word pairs at edit distance 1 using a distributed trie of letter frequencies.

Letters are bucketed by code point, and level i of the trie branches on a word's letter count in bucket i. One edit
decrements at most one bucket and increments at most one other. A depth-first search from a query word may therefore
deviate from the word's own path twice: once for a surplus of one letter, and once for a deficit. The surplus is always
applied first, since the search from the other word of the pair covers the opposite order. The candidates in the leaves
it reaches are then verified.

The trie is range-partitioned into shards of adjacent leaves, and each word is routed to the shards its search can reach.
"""

import zlib
from collections.abc import Iterator
from functools import cached_property
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomledger.llm.batches import (
    sizes_to_offsets,
    to_code_points,
    map_texts,
    sizes_to_group_ids,
    concat_ranges,
    reduce_groups,
    mark_run_starts,
    iter_slices,
)

LEVELS = 15
# Paths store each count modulo 2 ** COUNT_BITS. Collisions only add candidates to a leaf, so no match is missed.
COUNT_BITS = 4
COUNT_MASK = 2**COUNT_BITS - 1
PLACE_VALUES = 1 << COUNT_BITS * np.arange(LEVELS)[::-1]

MAX_SHARDS = 2**16
SAMPLES_PER_SHARD = 16
LETTER_BATCH_SIZE = 2**21


def find_similar_words(words: DataFrame, *, shard_words: int = 50_000) -> DataFrame:
    """Return one row per `word` and similar word `near`, with the count of the latter as `near_n`.

    `words` must have distinct, non-empty values of `word`, each with its count `n`, and is scanned more than once. Two
    words are similar if they differ by one inserted, deleted or substituted code point. Each task holds one shard of
    about `shard_words` words in memory at a time; the shard size doesn't affect the result.
    """
    boundaries = _sample_shard_boundaries(words, shard_words)

    def route_to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[part] for batch in batches for part in iter_slices(batch["word"])
        ):
            encoded = _EncodedWords(rows["word"])
            for is_query, (word_idx, shards) in enumerate(
                [encoded.homes(boundaries), encoded.visits(boundaries)]
            ):
                yield rows.take(word_idx).append_column(
                    "turn", pa.array(2 * shards + is_query)
                )

    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tries = {}
        for (shard, is_query), chunks in groupby(
            _split_batches_by_turn(batches), itemgetter(0)
        ):
            if not is_query:
                tries = {shard: _Trie(pa.concat_batches([rows for _, rows in chunks]))}
            elif shard in tries:
                for _, rows in chunks:
                    yield from tries[shard].near(rows)

    # Sorting by `turn` puts each shard's indexed words before its queries, so the queries can be streamed.
    routed_df = words.select("word", F.col("n").cast("long")).mapInArrow(
        route_to_shards, "word string, n long, turn long"
    )
    sorted_df = routed_df.repartition(F.shiftright("turn", 1)).sortWithinPartitions(
        "turn"
    )
    return sorted_df.mapInArrow(search_shards, "word string, near string, near_n long")


def _sample_shard_boundaries(words: DataFrame, shard_words: int) -> np.ndarray:
    """Estimate shard boundary paths from a sample. A skewed leaf appears repeatedly and so spans several shards."""
    total = words.count()
    sample_size = min(-(-total // shard_words), MAX_SHARDS) * SAMPLES_PER_SHARD
    sample_df = words.filter(
        F.pmod(F.xxhash64("word"), F.lit(max(total, 1))) < sample_size
    )
    paths_df = sample_df.select(
        map_texts(
            "word", lambda: lambda texts: pa.array(_EncodedWords(texts).paths), "long"
        )
    )
    return np.sort(paths_df.toArrow().column(0).to_numpy())[
        SAMPLES_PER_SHARD::SAMPLES_PER_SHARD
    ]


def _split_batches_by_turn(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, int], pa.RecordBatch]]:
    for batch in batches:
        sort_keys = batch["turn"].to_numpy()
        for start, stop in pairwise(
            [*np.flatnonzero(mark_run_starts(sort_keys)), len(batch)]
        ):
            yield divmod(int(sort_keys[start]), 2), batch[start:stop]


class _EncodedWords:
    """A batch of words encoded as a flat array of code points, with per-bucket letter counts and trie paths."""

    def __init__(self, words: pa.Array):
        self.texts = words.to_pylist()
        self.lengths = np.array([len(text) for text in self.texts], np.int64)
        self.starts, self.letters = sizes_to_offsets(self.lengths), to_code_points(
            "".join(self.texts)
        )
        bucket_idx = sizes_to_group_ids(self.lengths) * LEVELS + self.letters % LEVELS
        self.counts = np.bincount(bucket_idx, minlength=len(words) * LEVELS).reshape(
            -1, LEVELS
        )
        self.paths = (self.counts & COUNT_MASK) @ PLACE_VALUES

    @cached_property
    def halves(self) -> np.ndarray:
        """Hashes of each word's prefix and suffix halves, indexed by letters deleted (0 or 1), side and word."""

        def hash_halves(text: str) -> list[int]:
            sizes = len(text), len(text) - 1
            return [
                hash(half)
                for size in sizes
                for half in (text[: size // 2], text[len(text) - size + size // 2 :])
            ]

        return np.array([hash_halves(text) for text in self.texts], np.int64).T.reshape(
            2, 2, -1
        )

    def homes(self, boundaries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's index and the single shard that stores it."""
        first_shard, n_shards = _get_shard_ranges(boundaries, self.paths)
        salt = np.array([zlib.crc32(text.encode()) for text in self.texts], np.int64)
        return np.arange(len(first_shard)), first_shard + salt % n_shards

    def visits(self, boundaries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (word index, shard) pairs where the shard may hold a leaf within the edit budget."""
        decr, incr = (
            ((self.counts + step & COUNT_MASK) - (self.counts & COUNT_MASK))
            for step in (-1, 1)
        )
        decr, incr, (surplus, deficit) = (
            decr * PLACE_VALUES,
            incr * PLACE_VALUES,
            np.triu_indices(LEVELS, 1),
        )
        nonzero = self.counts > 0
        deltas = [
            np.zeros_like(decr[:, :1]),
            decr * nonzero,
            (decr[:, surplus] + incr[:, deficit]) * nonzero[:, surplus],
        ]
        leaves = np.sort(self.paths[:, None] + np.hstack(deltas))
        word_idx = np.repeat(np.arange(len(leaves)), leaves.shape[1])
        leaves = leaves.ravel()
        distinct = mark_run_starts(word_idx, leaves)
        first_shard, n_shards = _get_shard_ranges(boundaries, leaves[distinct])
        return _distinct_pairs(
            np.repeat(word_idx[distinct], n_shards),
            concat_ranges(first_shard, n_shards),
        )


def _get_shard_ranges(
    boundaries: np.ndarray, paths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each leaf's first shard and the number of shards it spans."""
    first_shard = np.searchsorted(boundaries, paths)
    return (
        first_shard,
        np.searchsorted(boundaries, paths, side="right") - first_shard + 1,
    )


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(left << 32 | right)
    return np.divmod(pairs[mark_run_starts(pairs)], 2**32)


class _Trie:
    """The trie for one shard. Nodes are identified by their path prefix, and each level is a sorted array of nodes."""

    def __init__(self, rows: pa.RecordBatch):
        self.rows = rows
        self.words = _EncodedWords(rows["word"])
        self.levels = [np.unique(self.words.paths // value) for value in PLACE_VALUES]
        # One edit leaves half of a word intact, so indexing by halves avoids comparing all pairs of anagrams in a leaf.
        self.orders = [
            np.argsort(self.words.paths ^ half) for half in self.words.halves[0]
        ]
        self.files = [
            (self.words.paths ^ half)[order]
            for half, order in zip(self.words.halves[0], self.orders)
        ]

    def near(self, rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        queries = _EncodedWords(rows["word"])
        for query_idx, leaves, surplus, deficit in self._search(queries):
            query_idx, match_idx = self._verify(
                queries, query_idx, leaves, lost=deficit - surplus
            )
            matches = rows.take(query_idx), self.rows.take(match_idx)
            # Pairs within a leaf are found in both directions. Other pairs are found only once and must be mirrored.
            for word, near in [matches] if surplus else [matches, matches[::-1]]:
                yield pa.record_batch(
                    {"word": word["word"], "near": near["word"], "near_n": near["n"]}
                )

    def _search(
        self, queries: _EncodedWords
    ) -> Iterator[tuple[np.ndarray, np.ndarray, int, int]]:
        """Yield query indices, the leaves reached and the remaining edit budget, batching queries with the same edits."""
        stack = [
            (0, queries.paths.argsort(), np.zeros(len(queries.paths), np.int64), 1, 1)
        ]
        while stack:
            level, query_idx, nodes, surplus, deficit = stack.pop()
            if level == LEVELS:
                yield query_idx, nodes, surplus, deficit
                continue
            edits = [(-1, 0, deficit)] if surplus else [(1, 0, 0)] if deficit else []
            for delta, *budget in [(0, surplus, deficit), *edits]:
                counts = queries.counts[query_idx, level] + delta
                level_nodes = self.levels[level]
                children = nodes << COUNT_BITS | counts & COUNT_MASK
                exists = (counts >= 0) & (
                    level_nodes.take(
                        np.searchsorted(level_nodes, children), mode="clip"
                    )
                    == children
                )
                if exists.any():
                    stack.append(
                        (level + 1, query_idx[exists], children[exists], *budget)
                    )

    def _verify(
        self,
        queries: _EncodedWords,
        query_idx: np.ndarray,
        leaves: np.ndarray,
        lost: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pair each query with the words in its candidate leaf that are `lost` letters shorter and one edit away."""
        matches = []
        for half, order, keys in zip(queries.halves[lost], self.orders, self.files):
            starts, stops = (
                np.searchsorted(keys, leaves ^ half[query_idx], side)
                for side in ("left", "right")
            )
            batch_ids = (
                np.cumsum((stops - starts) * queries.lengths[query_idx])
                // LETTER_BATCH_SIZE
            )
            for part in map(
                slice,
                batch_starts := np.flatnonzero(mark_run_starts(batch_ids)),
                [*batch_starts[1:], None],
            ):
                sizes = stops[part] - starts[part]
                pairs = np.stack(
                    [
                        np.repeat(query_idx[part], sizes),
                        order[concat_ranges(starts[part], sizes)],
                    ]
                )
                pairs = pairs[
                    :, queries.lengths[pairs[0]] - lost == self.words.lengths[pairs[1]]
                ]
                matches.append(pairs[:, self._one_edit(queries, *pairs, lost)])
        return _distinct_pairs(*np.hstack(matches))

    def _one_edit(
        self,
        queries: _EncodedWords,
        query_idx: np.ndarray,
        candidate_idx: np.ndarray,
        lost: int,
    ) -> np.ndarray:
        """Check whether each pair is exactly one edit apart by comparing the first mismatch from either end."""
        sizes = self.words.lengths[candidate_idx]
        positions = concat_ranges(np.zeros_like(sizes), sizes)
        offsets = sizes_to_offsets(sizes)
        letter_idx = concat_ranges(queries.starts[query_idx], sizes)
        expected = self.words.letters[
            concat_ranges(self.words.starts[candidate_idx], sizes)
        ]
        first = reduce_groups(
            np.minimum,
            np.where(
                queries.letters[letter_idx] != expected, positions, len(positions)
            ),
            offsets,
        )
        last = reduce_groups(
            np.maximum,
            np.where(queries.letters[letter_idx + lost] != expected, positions, -1),
            offsets,
        )
        return last < first if lost else last == first
