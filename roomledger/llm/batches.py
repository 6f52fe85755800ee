"""Helpers for processing Arrow text batches in a task. Memory is bounded by the slice size or the longest text."""

import ctypes
import gc
import sys
import unicodedata
from collections.abc import Callable, Iterator
from functools import wraps
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SLICE_BYTES = 4 * 2**20
CACHE_BYTES = 32 * 2**20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

ArrayFunction = Callable[[pa.Array], pa.Array]
Shape = tuple[int, ...]
TaskFunction = Callable[[Iterator], Iterator]


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to about `SLICE_BYTES`, unless the session already configures a limit."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, SLICE_BYTES)


def releasing_memory(task: TaskFunction) -> TaskFunction:
    """Decorate a task function to release freed memory to the OS after each batch and on completion.

    Spark reuses Python workers, whose allocators would otherwise retain the peak memory of every operator they ran.
    """

    def release_after_each(batches: Iterator) -> Iterator:
        for batch in batches:
            yield batch
            _release_free_pages()

    @wraps(task)
    def wrapper(batches: Iterator) -> Iterator:
        yield from task(release_after_each(batches))
        gc.collect()
        _release_free_pages()

    return wrapper


def _release_free_pages() -> None:
    pa.default_memory_pool().release_unused()
    # `malloc_trim` is only available in glibc.
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def iter_slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of about `target_bytes` each, without splitting any text."""
    end_offsets = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy() + 1)
    start = 0
    while start < len(texts):
        stop = int(np.searchsorted(end_offsets, end_offsets[start] + target_bytes))
        yield slice(start, stop)
        start = stop


def map_texts(
    column: str,
    make_mapper: Callable[[], ArrayFunction],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Compute one value per text with an Arrow UDF, treating nulls as empty strings.

    Each task calls `make_mapper` once and applies the returned function to every slice.
    """

    @releasing_memory
    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        mapper = make_mapper()
        for texts in batches:
            yield pa.concat_arrays(
                [
                    mapper(texts[chunk].fill_null(""))
                    for chunk in iter_slices(texts, slice_bytes)
                ]
            )

    limit_arrow_batch_size(SparkSession.active())
    # Marked nondeterministic only so that a filter on the result doesn't make Spark evaluate the UDF twice.
    return F.arrow_udf(map_batches, schema).asNondeterministic()(
        F.make_valid_utf8(F.col(column).cast("string"))
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive group, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_group_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the group index of each element, given the sizes of consecutive groups."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each pair of start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def mark_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one in any key."""
    is_run_start = np.ones(len(keys[0]), bool)
    is_run_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return is_run_start


def reduce_groups(
    ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray, fill_value: float = 0
) -> np.ndarray:
    """Reduce the rows between each pair of consecutive offsets. Empty groups get `fill_value`."""
    non_empty = np.diff(offsets) > 0
    result = np.full((len(non_empty), *values.shape[1:]), fill_value, values.dtype)
    result[non_empty] = ufunc.reduceat(values, offsets[:-1][non_empty])
    return result


class Words(NamedTuple):
    """Flattened words of a batch of texts. The words of text i are `values[bounds[i]:bounds[i + 1]]`."""

    values: pa.Array
    bounds: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Split texts into words on ASCII whitespace."""
    tokens = pc.ascii_split_whitespace(texts.fill_null(""))
    values = tokens.flatten()
    offsets = tokens.offsets.to_numpy().astype(np.int64)
    non_empty = pc.binary_length(values).to_numpy() > 0
    return (
        Words(values, offsets)
        if non_empty.all()
        else Words(values.filter(non_empty), sizes_to_offsets(non_empty)[offsets])
    )


class WordCache:
    """Memoizes a value per distinct word. Stops adding entries when full, since frequent words tend to appear early."""

    def __init__(self, compute: ArrayFunction):
        self.compute = compute
        self.words = pa.array([], pa.large_string())
        self.values = compute(self.words)

    def __call__(self, words: pa.Array) -> pa.Array:
        encoded = words.dictionary_encode()
        distinct_words = encoded.dictionary.cast(pa.large_string())
        cache_indices = (
            pc.index_in(distinct_words, value_set=self.words)
            .fill_null(-1)
            .to_numpy()
            .copy()
        )
        misses = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self.words) + np.arange(len(misses))
        values = pa.concat_arrays(
            [
                self.values,
                *(self.compute(misses[chunk]) for chunk in iter_slices(misses, 2**14)),
            ]
        )
        if self.words.nbytes + misses.nbytes + values.nbytes <= CACHE_BYTES:
            self.words, self.values = pa.concat_arrays([self.words, misses]), values
        return values.take(cache_indices).take(encoded.indices)


def normalize_words(words: pa.Array) -> tuple[list[str], np.ndarray]:
    """Lowercase words and strip non-letters. Return the non-empty results and each input word's offsets into them."""
    normalized = pc.replace_substring_regex(pc.utf8_lower(words), r"[^\p{L}\p{M}]+", "")
    non_empty = pc.binary_length(normalized).to_numpy() > 0
    return normalized.filter(non_empty).to_numpy(False).tolist(), sizes_to_offsets(
        non_empty
    )


def build_case_folding_table(categories: str) -> np.ndarray:
    """Build a table mapping each code point to lowercase, or to a space if its Unicode category is not listed.

    Code points outside the Basic Multilingual Plane are unchanged.
    """
    table = np.arange(0x110000, dtype=np.uint32)
    bmp_chars = map(chr, range(0x10000))
    table[:0x10000] = [
        ord(char.lower()[0] if unicodedata.category(char)[0] in categories else " ")
        for char in bmp_chars
    ]
    return table


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def hash_char_ngrams(
    tokens: list[str], shapes: list[Shape], bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each shape, yield the token indices and hashes of all character n-grams, with tokens padded as "<token>".

    A shape lists character offsets: (0, 1, 2) gives trigrams, and (0, 1, 3) gives trigrams that skip one character.
    """
    code_points = to_code_points("".join(f"<{token}>" for token in tokens))
    token_indices = sizes_to_group_ids(
        np.array([len(token) + 2 for token in tokens], np.int64)
    )
    for shape in shapes:
        num_ngrams = max(len(code_points) - shape[-1], 0)
        within_token = token_indices[:num_ngrams] == token_indices[shape[-1] :]
        yield token_indices[:num_ngrams][within_token], hash_shape(
            code_points, shape, bits
        )[within_token]


def hash_shape(code_points: np.ndarray, shape: Shape, bits: int) -> np.ndarray:
    """Hash the n-gram given by the offsets in `shape` at every valid start position."""
    hashes = np.full(max(len(code_points) - shape[-1], 0), len(shape), np.uint32)
    for offset in shape:
        hashes ^= code_points[offset : offset + len(hashes)]
        hashes *= np.uint32(0x9E3779B1)
    return hashes >> np.uint32(32 - bits)
