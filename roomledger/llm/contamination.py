"""Detect exact and approximate benchmark contamination in documents (based on Rasmussen et al., 2006).

By the q-gram lemma, a passage of m characters shares at least m + 1 - q (k + 1) q-grams with any substring within
edit distance k, and these hits lie on at most k + 1 adjacent diagonals. Hits are therefore counted in a sliding
window over overlapping diagonal bands, and seed-and-extend alignment runs only where the count reaches that
threshold. The filter has no false negatives, regardless of where in the item a match starts.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import lru_cache, reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomledger.llm.batches import (
    sizes_to_offsets,
    to_code_points,
    build_case_folding_table,
    hash_shape,
    map_texts,
    sizes_to_group_ids,
    concat_ranges,
    mark_run_starts,
    iter_slices,
)
from roomledger.llm.frames import row_key, temp_column_name, stage
from roomledger.sources.files import Scratch

LEAK_FIELDS = ["item_id", "passage", "start", "end", "edits"]
LEAKS_SCHEMA = f"array<struct<{', '.join(f'{name}: bigint' for name in LEAK_FIELDS)}>>"
HASH_BITS = 22
OFFSET_BITS = 31
HITS_AT_ONCE = 2**21
SEED_BATCH_SIZE = 2**14
SEARCH_BATCH_BYTES = 2**20
MAX_CACHED_INDEXES = 3
# A single character padded with a space on each side.
MIN_QGRAM_LENGTH = 3
MAX_REPORTED_ITEMS = 20

Item = tuple[int | None, str]


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds that define a benchmark leak.

    Matching is case-insensitive, and each run of non-alphanumeric characters is collapsed to one space. A substring of
    an item with at least `passage_chars` characters, or the whole of a shorter item, is a leak if the text matches it
    within `error_rate` edits per character. The edit budget is capped so that at least one q-gram stays intact.
    Substrings of twice that length are detected through their shorter parts. An exact quote of `quote_words`
    consecutive words is also a leak, regardless of its length. Items shorter than `min_chars` must match exactly and
    on word boundaries, because fuzzy matching would produce false positives.
    """

    passage_chars: int = 64
    error_rate: float = 0.1
    q: int = 8
    min_chars: int = 24
    quote_words: int = 13

    def __post_init__(self):
        if not (
            2 <= self.q <= self.min_chars <= self.passage_chars and self.error_rate >= 0
        ):
            raise ValueError(
                "2 <= q <= min_chars <= passage_chars must hold, and error_rate can't be negative"
            )
        if 2 * self.quote_words <= self.q:
            raise ValueError(
                "quote_words must be over half of q, so that every quote holds a q-gram"
            )

    def budget(self, length: np.ndarray | int) -> np.ndarray:
        return np.minimum(np.int64(length * self.error_rate), length // self.q - 1)


def mark_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    *,
    column: str = "leaks",
    block_chars: int = 32_000_000,
    index_chars: int = 1_000_000,
) -> DataFrame:
    """Add an array column of the `benchmark` (`item_id`, `text`) passages found anywhere in each document.

    Items are searched in full but reported as consecutive passages of `passage_chars`. A match is attributed to every
    passage in which one of its exactly matching q-grams starts.
    Each entry contains the `item_id`, the `passage` index within the item, the number of `edits`, and the `start` and
    exclusive `end` of the best match in code points. Ties are broken by the earliest end. The benchmark is sent to
    tasks in blocks of about `block_chars` and indexed in shards of about `index_chars`. Documents are scanned once per
    block, and a single block requires no shuffle. For additional blocks, only the leaks are staged, and they are
    joined back to the documents once. Neither size affects the result.

    Null or empty texts have no leaks. Items that are null or have no alphanumeric characters never match, and
    duplicate items are counted once. Rows are processed independently, so ids may be null or duplicated. Existing
    columns are preserved, except that `column` is overwritten if present.
    """

    def build_search_column(items: list[Item]) -> Column:
        return map_texts(
            "text",
            lambda: _BenchmarkBlock(items, config, index_chars).search,
            LEAKS_SCHEMA,
        )

    block_searches = map(
        build_search_column, _iter_benchmark_blocks(benchmark, block_chars)
    )
    empty_leaks = F.array().cast(LEAKS_SCHEMA)
    first_leaks = next(block_searches, empty_leaks)
    key_col = temp_column_name()
    extra_col = temp_column_name()
    with Scratch(docs.sparkSession) as scratch:
        block_dfs = (
            docs.select(row_key().alias(key_col), leaks.alias(extra_col))
            for leaks in block_searches
        )
        leak_dfs = [
            stage(block_df.filter(F.size(extra_col) > 0).distinct(), scratch)
            for block_df in block_dfs
        ]
        if not leak_dfs:
            return docs.withColumn(column, F.sort_array(first_leaks))
        extra_df = stage(
            reduce(DataFrame.union, leak_dfs)
            .groupBy(key_col)
            .agg(F.flatten(F.collect_list(extra_col)))
        )
    joined_df = docs.withColumn(key_col, row_key()).join(
        extra_df.toDF(key_col, extra_col), key_col, "left"
    )
    return joined_df.withColumn(
        column, F.sort_array(F.concat(first_leaks, F.coalesce(extra_col, empty_leaks)))
    ).drop(key_col, extra_col)


def count_leaks_by_item(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    **size_options: int,
) -> DataFrame:
    """Return each `item_id` found by `mark_leaks`, with the number of rows that contain it as `n_docs`."""
    marked_df = mark_leaks(
        docs.select("doc_id", "text"), benchmark, config, **size_options
    )
    leaked_items_df = marked_df.select(
        F.explode(F.array_distinct("leaks.item_id")).alias("item_id")
    )
    return leaked_items_df.groupBy("item_id").agg(F.count("*").alias("n_docs"))


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    *,
    max_share: float = 0.01,
    **size_options: int,
) -> DataFrame:
    """Return the rows with no leaks, keeping the schema unchanged. `size_options` are passed to `mark_leaks`.

    An item shorter than `min_chars`, such as the answer "The", may be common language rather than a leak. If such an
    item appears in more than one row and in more than `max_share` of all rows, raise a `ValueError` that identifies it
    instead of dropping any rows.
    """
    normalized_text = F.trim(
        F.regexp_replace("text", r"[^\p{L}\p{M}\p{N}\x{10000}-\x{10FFFF}]++", " ")
    )
    short_items_df = benchmark.filter(
        F.length(normalized_text).between(1, config.min_chars - 1)
    )
    if not short_items_df.isEmpty():
        frequent_df = count_leaks_by_item(
            docs, short_items_df, config, **size_options
        ).filter(F.col("n_docs") > max(max_share * docs.count(), 1))
        if frequent_items := frequent_df.orderBy(F.desc("n_docs"), "item_id").take(
            MAX_REPORTED_ITEMS
        ):
            details = ", ".join(
                f"item {item_id} is in {count} documents"
                for item_id, count in frequent_items
            )
            raise ValueError(
                f"{details}; take such short items out of the benchmark, or raise max_share"
            )
    leaks_col = temp_column_name()
    return (
        mark_leaks(docs, benchmark, config, column=leaks_col, **size_options)
        .filter(F.size(leaks_col) == 0)
        .drop(leaks_col)
    )


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_chars: int
) -> Iterator[list[Item]]:
    items_df = benchmark.select(F.col("item_id").cast("long"), "text").distinct()
    items_df = items_df.filter(F.length("text") > 0)
    n_blocks = -(
        -(items_df.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars
    )
    for block_id in range(n_blocks):
        block_df = items_df.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block_id
        )
        yield list(map(tuple, block_df.collect()))


def _normalize_texts(
    table: np.ndarray, texts: list[str], gap: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the normalized code points, their original positions, and the start offset of the gap before each text.

    Each text is padded with a space on both sides, and the padded texts are delimited by gaps of zeros.
    """
    characters = table[
        to_code_points(
            "".join([*(f"{' ' * gap} {text} " for text in texts), " " * gap])
        )
    ]
    bounds = sizes_to_offsets([gap + len(text) + 2 for text in texts])
    characters[bounds[:, None] + np.arange(gap)] = 0
    source_positions = np.flatnonzero(
        (characters != ord(" ")) | mark_run_starts(characters)
    )
    return characters[source_positions], source_positions, bounds


class _BenchmarkBlock:
    """A block of benchmark items, sharded into size-limited indexes that are searched sequentially.

    Short items are padded with spaces and matched exactly. Those still shorter than q use `MIN_QGRAM_LENGTH` instead.
    """

    def __init__(self, items: list[Item], config: MatchConfig, index_chars: int):
        def get_group_key(item: Item) -> tuple[bool, int]:
            return item[1].startswith(" "), (
                config.q if len(item[1]) >= config.q else MIN_QGRAM_LENGTH
            )

        table = build_case_folding_table("LMN")
        self.parts = []
        normalized = (
            (
                item_id,
                _normalize_texts(table, [text], 0)[0].tobytes().decode("utf-32-le"),
            )
            for item_id, text in items
        )
        patterns = [
            (item_id, text if len(text) - 2 < config.min_chars else text[1:-1])
            for item_id, text in normalized
        ]
        for (is_exact, q), group in groupby(
            sorted((item for item in patterns if item[1] != " "), key=get_group_key),
            get_group_key,
        ):
            group, exact_config = list(group), replace(
                config, q=q, error_rate=0, passage_chars=config.min_chars + 2
            )
            shard_ids = (
                sizes_to_offsets([len(text) for _, text in group])[:-1] // index_chars
            )
            for _, shard in groupby(zip(shard_ids, group), lambda pair: pair[0]):
                self.parts.append(
                    (
                        [item for _, item in shard],
                        exact_config if is_exact else config,
                        table,
                        is_exact,
                    )
                )
        self.index = lru_cache(MAX_CACHED_INDEXES)(
            lambda shard_id: _QGramIndex(*self.parts[shard_id])
        )

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the list of leaks for each text."""
        row_ids = [np.zeros(0, np.int64)]
        leaks = [pa.array([], pa.struct(dict.fromkeys(LEAK_FIELDS, pa.int64())))]
        for index in map(self.index, range(len(self.parts))):
            for batch in iter_slices(texts, SEARCH_BATCH_BYTES):
                batch_row_ids, batch_leaks = index.search(texts[batch])
                row_ids.append(batch_row_ids + batch.start)
                leaks.append(batch_leaks)
        row_ids = np.concatenate(row_ids)
        list_offsets = sizes_to_offsets(
            np.bincount(row_ids, minlength=len(texts))
        ).astype(np.int32)
        return pa.ListArray.from_arrays(
            list_offsets, pa.concat_arrays(leaks).take(row_ids.argsort())
        )


class _QGramIndex:
    """An inverted index from q-gram hashes to offsets in the concatenated, normalized items."""

    def __init__(
        self, items: list[Item], config: MatchConfig, table: np.ndarray, is_padded: bool
    ):
        self.table = table
        self.matching = config
        self.shape = tuple(range(config.q))
        self.framed = is_padded
        item_texts = [text for _, text in items]
        self.ids = pa.array([item_id for item_id, _ in items], pa.int64())
        self.lengths = np.array([len(text) for text in item_texts], np.int64)
        self.characters = to_code_points("".join(f"{text} " for text in item_texts))
        self.begins, self.owners = sizes_to_offsets(
            self.lengths + 1
        ), sizes_to_group_ids(self.lengths + 1).astype(np.int32)
        self.word_starts = np.append(0, np.flatnonzero(self.characters == ord(" ")) + 1)

        self.longest = 2 * config.passage_chars - 1
        self.most_edits = int(config.budget(self.longest))
        # A band spans two adjacent bins of diagonals, each wider than the maximum edit budget.
        self.cell_bits = self.most_edits.bit_length()
        match_lengths = np.arange(self.longest + 1)
        min_hits = match_lengths + 1 - config.q * (config.budget(match_lengths) + 1)
        min_hits[config.passage_chars] = min_hits[config.passage_chars :].min()
        self.shortest = np.minimum(self.lengths, config.passage_chars)
        self.bounds = np.minimum(
            min_hits[self.shortest], 2 * config.quote_words - config.q
        )

        offsets = concat_ranges(self.begins[:-1], self.lengths - config.q + 1)
        hashes = hash_shape(self.characters, self.shape, HASH_BITS)[offsets]
        self.offsets = offsets[hashes.argsort()]
        self.firsts = sizes_to_offsets(
            np.bincount(hashes, minlength=2**HASH_BITS)
        ).astype(np.int32)
        self.occurs = np.diff(self.firsts) > 0

    def search(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return row indices and their leaks. Texts are concatenated with gaps too wide for a match to span."""
        gap = 1 << self.cell_bits
        characters, source_positions, text_bounds = _normalize_texts(
            self.table, texts.to_pylist(), gap
        )
        normalized_bounds = np.searchsorted(source_positions, text_bounds)

        def select_best_matches(matches: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            items, passages, starts, ends, edits = matches
            row_ids = np.searchsorted(normalized_bounds, starts, side="right") - 1
            best = np.lexsort((-starts, ends, edits, passages, items, row_ids))
            best = best[mark_run_starts(row_ids[best], items[best], passages[best])]
            return row_ids[best], matches[:, best]

        candidates = np.hstack(
            [select_best_matches(matches)[1] for matches in self._matches(characters)]
        )
        row_ids, (items, passages, starts, ends, edits) = select_best_matches(
            candidates
        )
        # Exclude the padding around short items and texts from the reported span.
        text_starts = text_bounds[row_ids] + gap + 1
        text_lengths = np.diff(text_bounds)[row_ids] - gap - 2
        span = (
            source_positions[starts + self.framed] - text_starts,
            source_positions[ends - 1 - self.framed] + 1 - text_starts,
        )
        fields = [
            self.ids.take(items),
            passages,
            *(endpoint.clip(0, text_lengths) for endpoint in span),
            edits,
        ]
        return row_ids, pa.StructArray.from_arrays(fields, LEAK_FIELDS)

    def _matches(self, characters: np.ndarray) -> Iterator[np.ndarray]:
        """Yield batches of matches as arrays with five rows: item, passage, start, end and edits."""
        hashes = hash_shape(characters, self.shape, HASH_BITS)
        positions = np.flatnonzero(self.occurs[hashes])
        for seeds in self._seeds(positions, hashes[positions], characters):
            for batch in np.split(
                seeds, range(SEED_BATCH_SIZE, seeds.shape[1], SEED_BATCH_SIZE), axis=1
            ):
                yield self._align(*batch, characters)

    def _passages(self, offsets: np.ndarray) -> np.ndarray:
        return (
            offsets - self.begins[self.owners[offsets]]
        ) // self.matching.passage_chars

    def _seeds(
        self, positions: np.ndarray, hashes: np.ndarray, characters: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield alignment seeds: the item offsets and text positions of shared q-grams that pass the filter."""
        bucket_starts = self.firsts[hashes]
        counts = self.firsts[hashes + 1] - bucket_starts
        if counts.sum() > HITS_AT_ONCE and len(positions) > 4 * self.longest:
            # The halves overlap by more than the maximum match length, so no match is lost at the split.
            for half in (
                slice(len(positions) // 2 + self.longest),
                slice(len(positions) // 2 - self.longest, None),
            ):
                yield from self._seeds(positions[half], hashes[half], characters)
            return
        offsets = self.offsets[concat_ranges(bucket_starts, counts)]
        diagonals = np.repeat(positions + len(self.characters), counts) - offsets
        hits = np.sort(
            np.concatenate(
                [
                    self._crowded(offsets, diagonals, shift)
                    for shift in (0, 1 << self.cell_bits)
                ]
            )
        )
        diagonals, offsets = np.divmod(hits[mark_run_starts(hits)], 1 << OFFSET_BITS)
        positions = diagonals + offsets - len(self.characters)
        is_equal = np.logical_and.reduce(
            [
                self.characters[offsets + i] == characters[positions + i]
                for i in self.shape
            ]
        )
        seeds = np.stack([offsets[is_equal], positions[is_equal]])
        # All q-grams in an exactly matching run produce the same alignment, so keep one per run and passage.
        yield seeds[
            :,
            mark_run_starts(
                *(seeds - np.arange(seeds.shape[1])), self._passages(seeds[0])
            ),
        ]

    def _crowded(
        self, offsets: np.ndarray, diagonals: np.ndarray, shift: int
    ) -> np.ndarray:
        """Return the bit-packed diagonal and offset of each hit in a band window that meets its item's threshold."""
        band_bits = self.cell_bits + 1
        diagonals = diagonals + shift
        band_mask = (1 << band_bits) - 1
        offset_mask = (1 << OFFSET_BITS) - 1
        hits = np.sort(
            (diagonals >> band_bits << OFFSET_BITS | offsets) << band_bits
            | diagonals & band_mask
        )
        band_offsets = hits >> band_bits
        stops = (
            np.arange(len(hits)) + self.bounds[self.owners[band_offsets & offset_mask]]
        )
        starts = np.flatnonzero(
            (stops <= len(hits))
            & (band_offsets.take(stops - 1, mode="clip") - band_offsets < self.longest)
        )
        stops = np.maximum.accumulate(stops[starts])
        starts[1:] = np.maximum(starts[1:], stops[:-1])
        hits = hits[concat_ranges(starts, stops - starts)]
        diagonals = (
            hits >> band_bits + OFFSET_BITS << band_bits | hits & band_mask
        ) - shift
        return diagonals << OFFSET_BITS | hits >> band_bits & offset_mask

    def _align(
        self, offsets: np.ndarray, positions: np.ndarray, characters: np.ndarray
    ) -> np.ndarray:
        """Extend each seed to the match with the fewest edits that meets the length and edit limits, if any."""
        q, items = self.matching.q, self.owners[offsets]
        prefix_lengths = offsets - self.begins[items]
        item_left, text_left = self._extend(
            offsets - 1, positions - 1, prefix_lengths, -1, characters
        )
        item_right, text_right = self._extend(
            offsets + q,
            positions + q,
            self.lengths[items] - prefix_lengths - q,
            1,
            characters,
        )
        matches, unmatched = [], np.ones(len(items), bool)
        for edits in range(self.most_edits + 1):
            lengths = item_left[: edits + 1] + q + item_right[edits::-1]
            max_length = lengths.max(0)
            is_leak = (max_length >= self.shortest[items]) & (
                self.matching.budget(max_length) >= edits
            )
            if edits == 0 and not self.framed:
                first_word = np.searchsorted(self.word_starts, offsets - item_left[0])
                stop_word = (
                    np.searchsorted(
                        self.word_starts, offsets + q + item_right[0] + 1, side="right"
                    )
                    - 1
                )
                is_leak |= stop_word - first_word >= self.matching.quote_words
            matched = np.flatnonzero(is_leak & unmatched)
            unmatched[matched], left_edits = False, lengths[:, matched].argmax(0)
            span = (
                positions[matched] - text_left[left_edits, matched],
                positions[matched] + q + text_right[edits - left_edits, matched],
            )
            matches.append(
                np.stack(
                    [
                        items[matched],
                        self._passages(offsets[matched]),
                        *span,
                        np.full(len(matched), edits),
                    ]
                )
            )
        return np.hstack(matches)

    def _extend(
        self,
        offsets: np.ndarray,
        positions: np.ndarray,
        room: np.ndarray,
        step: int,
        characters: np.ndarray,
    ) -> np.ndarray:
        """Return the aligned item and text lengths in one direction, indexed by edit count and seed."""
        max_edits, active = self.most_edits, np.arange(len(offsets))
        extents = np.zeros((2, max_edits + 1, len(offsets)), np.int32)
        diagonals = np.arange(
            -max_edits, max_edits + 1, dtype=np.min_scalar_type(-4 * max_edits - 4)
        )[:, None]
        costs = np.repeat(
            np.where(diagonals < 0, max_edits + 1, diagonals), len(offsets), axis=1
        )
        window = characters.take(positions + step * diagonals, mode="clip")
        for length in range(1, self.longest - self.matching.q + 1):
            next_costs = costs + (
                window
                != self.characters.take(
                    offsets[active] + step * (length - 1), mode="clip"
                )
            )
            np.minimum(next_costs[:-1], costs[1:] + 1, out=next_costs[:-1])
            for distance in (1 << power for power in range(self.cell_bits)):
                np.minimum(
                    next_costs[distance:],
                    next_costs[:-distance] + distance,
                    out=next_costs[distance:],
                )
            costs, edits = next_costs, next_costs.min(0)
            can_extend = (edits <= max_edits) & (length <= room[active])
            if not can_extend.all():
                active, edits, costs, window = (
                    array.compress(can_extend, -1)
                    for array in (active, edits, costs, window)
                )
            if not len(active):
                break
            extents[0, edits, active], extents[1, edits, active] = (
                length,
                length + costs.argmin(0) - max_edits,
            )
            window = np.vstack(
                [
                    window[1:],
                    characters.take(
                        positions[active] + step * (length + max_edits), mode="clip"
                    ),
                ]
            )
        return extents
