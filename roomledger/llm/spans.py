"""Normalize texts into one array of letters and spaces, split into short overlapping spans across word boundaries."""

import numpy as np

from roomledger.llm.batches import (
    sizes_to_offsets,
    to_code_points,
    sizes_to_group_ids,
    concat_ranges,
    reduce_groups,
    mark_run_starts,
)

SPACE_CODE = ord(" ")
# Word spans longer than this are replaced by sliding windows of WINDOW characters with a stride of 1.
MAX_SPAN_LENGTH = 40
WINDOW = 12


class WordSpans:
    """Word unigram and bigram spans for a batch of texts, each including its surrounding spaces.

    `table` lowercases letters and maps all other characters to spaces. Consecutive spaces are collapsed, and spaces
    between two single letters are removed. The spans of text i are indexed from `bounds[i]` up to `bounds[i + 1]`.
    """

    def __init__(self, texts: list[str], table: np.ndarray):
        self.written = "".join(f"  {text} " for text in texts)
        characters = table.take(to_code_points(self.written))
        text_offsets = sizes_to_offsets([len(text) + 3 for text in texts])
        characters[text_offsets[:-1]] = 0
        source_indices = np.flatnonzero(
            (characters != SPACE_CODE) | mark_run_starts(characters)
        )
        spaces = np.flatnonzero(characters.take(source_indices) == SPACE_CODE)
        is_single_letter = (np.diff(spaces) == 2) & (
            characters[source_indices[spaces[:-1] + 1]] != 0
        )
        self.origins = np.delete(
            source_indices, spaces[1:-1][is_single_letter[:-1] & is_single_letter[1:]]
        )
        self.characters = characters.take(self.origins)
        self.borders = np.searchsorted(self.origins, text_offsets)
        self.starts, self.stops, self.of_one_word = self._cover()
        self.bounds = np.searchsorted(np.maximum.accumulate(self.starts), self.borders)

    def spelled(self, indices: np.ndarray) -> list[str]:
        ranges = zip(self.starts[indices], self.stops[indices])
        return [
            self.characters[start:stop].tobytes().decode("utf-32-le")
            for start, stop in ranges
        ]

    def as_written(self, index: int) -> str:
        letter_indices = (
            np.flatnonzero(
                self.characters[self.starts[index] : self.stops[index]] != SPACE_CODE
            )
            + self.starts[index]
        )
        return self.written[
            self.origins[letter_indices[0]] : self.origins[letter_indices[-1]] + 1
        ]

    def first_highest(self, scores: np.ndarray) -> np.ndarray:
        """Return the index of each text's first top-scoring span, or 0 for a text with no spans."""
        max_scores = np.repeat(
            reduce_groups(np.maximum, scores, self.bounds), np.diff(self.bounds)
        )
        return reduce_groups(
            np.minimum,
            np.where(scores == max_scores, np.arange(len(scores)), len(scores)),
            self.bounds,
        )

    def two_highest(self, scores: np.ndarray, min_score: float) -> np.ndarray:
        """Return each text's top score and the best score among spans whose letters don't overlap the top span."""
        best = self.first_highest(scores)[sizes_to_group_ids(np.diff(self.bounds))]
        is_disjoint = (self.stops - 1 <= self.starts[best]) | (
            self.starts >= self.stops[best] - 1
        )
        stacked_scores = np.column_stack(
            [scores, np.where(is_disjoint, scores, min_score)]
        )
        return reduce_groups(np.maximum, stacked_scores, self.bounds, min_score).clip(
            min_score
        )

    def _cover(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        spaces = np.flatnonzero(self.characters == SPACE_CODE)
        is_word = self.characters[spaces[:-1] + 1] != 0
        is_valid_ngram = np.column_stack(
            [is_word, is_word & np.append(is_word[1:], False)]
        )
        first_word, extra_words = np.divmod(np.flatnonzero(is_valid_ngram), 2)
        starts = spaces[first_word]
        stops = spaces[first_word + extra_words + 1] + 1
        is_long = stops - starts > MAX_SPAN_LENGTH
        counts = np.where(is_long, stops - starts - WINDOW + 1, 1)
        span_starts = concat_ranges(starts, counts)
        sizes = np.where(is_long, WINDOW, stops - starts)
        return (
            span_starts,
            span_starts + np.repeat(sizes, counts),
            np.repeat(extra_words == 0, counts),
        )
