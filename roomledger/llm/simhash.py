"""Near-duplicate detection using SimHash fingerprints and covering locality-sensitive hashing (Pagh, 2016)."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from roomledger.llm.batches import (
    sizes_to_offsets,
    map_texts,
    concat_ranges,
    reduce_groups,
    split_words,
)
from roomledger.llm.components import connected_components
from roomledger.llm.frames import row_key, temp_column_name, stage
from roomledger.operators.salting import Salting
from roomledger.sources.files import Scratch

SEED = 42
MAX_RADIUS = 8
SHINGLE_BATCH_SIZE = 2**16
TILE_BATCH_SIZE = 512


def build_covering_masks(radius: int) -> list[int]:
    """Return signed 64-bit masks such that any set of `radius` bits is cleared by at least one mask.

    Each bit is assigned a binary vector of length radius + 1, and mask v keeps the bits whose vector has an odd dot
    product with v. For any `radius` vectors, some nonzero v is orthogonal to all of them.
    """
    if not 0 <= radius <= MAX_RADIUS:
        raise ValueError(f"radius must be between 0 and {MAX_RADIUS}")
    n_masks = 2 ** (radius + 1) - 1
    # Multiplying by a number coprime to n_masks distributes the bits evenly across the vectors.
    vectors = [bit * 37 % n_masks + 1 for bit in range(64)]
    masks = [
        sum((vectors[bit] & v).bit_count() % 2 << bit for bit in range(64))
        for v in range(1, n_masks + 1)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def fingerprint(column: str = "text", shingle_words: int = 4) -> Column:
    """Return a text's SimHash as a signed long: the bits set in more than half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text shorter than `shingle_words` words is
    treated as a single shingle. Null texts and texts with no words hash to 0.
    """
    return map_texts(
        column,
        lambda: partial(_compute_fingerprints, shingle_words=shingle_words),
        "long",
    )


def find_near_duplicate_groups(
    docs: DataFrame, *, shingle_words: int = 4, radius: int = 4, tile_size: int = 1024
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the smallest id in its connected component.

    Fingerprints are linked if their Hamming distance is at most `radius`, with no false negatives. Identical
    fingerprints are deduplicated first. To handle skew, buckets with more than `tile_size` distinct fingerprints are
    compared in tiles across tasks, and joins are salted for very large groups of duplicates or near-duplicates.

    Null and empty texts all fall in one group. Rows with null or duplicate ids are grouped by their own text, and a
    group with only null ids has a null `component_id`. Texts are never truncated. Other columns are ignored.
    """
    fingerprints, representatives = _group_by_fingerprint(
        docs, shingle_words, radius, tile_size
    )
    fingerprints = fingerprints.select("row.doc_id", "fingerprint")
    joined = Salting.sampled(fingerprints, "fingerprint").join(
        fingerprints, representatives, ["fingerprint"], spread_by="doc_id"
    )
    return joined.select(
        "doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 4, radius: int = 4, tile_size: int = 1024
) -> DataFrame:
    """Keep exactly one row from each group found by `find_near_duplicate_groups`, with columns unchanged.

    The row with the smallest id (nulls last) is kept, with ties broken by the smallest text hash. Rows equal on both
    are deduplicated. The check for such duplicates reads only the row keys, so if there are none the texts are
    shuffled at most once.
    """
    fingerprints, representatives = _group_by_fingerprint(
        docs, shingle_words, radius, tile_size
    )
    key_col = temp_column_name()
    keys_to_keep = representatives.filter("holds_first").select(
        F.col("first").alias(key_col)
    )
    retained = docs.withColumn(key_col, row_key()).join(
        keys_to_keep, key_col, "left_semi"
    )
    has_unique_keys = fingerprints.groupBy("row").count().filter("count > 1").isEmpty()
    return (retained if has_unique_keys else retained.dropDuplicates([key_col])).drop(
        key_col
    )


def find_fingerprint_links(
    fingerprints: DataFrame, radius: int, tile_size: int, scratch: Scratch
) -> DataFrame:
    """Return edges (`a`, `b`) between distinct `fingerprint` values, with the same components as the full graph."""
    bucket_keys = (
        F.xxhash64(F.lit(mask), F.col("fingerprint").bitwiseAND(mask))
        for mask in build_covering_masks(radius)
    )
    bucketed = fingerprints.select(
        "fingerprint", F.explode(F.array(*bucket_keys)).alias("bucket")
    )
    bucket_sizes = bucketed.groupBy("bucket").count().filter("count > 1")
    candidate_buckets = stage(
        bucket_sizes.select(
            "bucket", F.ceil(F.col("count") / tile_size).alias("parts")
        ),
        scratch,
    )
    block_id = F.pmod(F.xxhash64("fingerprint"), "parts")
    replicated = bucketed.join(candidate_buckets, "bucket").withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    )
    tiles = replicated.groupBy(
        "bucket", F.least(block_id, "other"), F.greatest(block_id, "other")
    )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), TILE_BATCH_SIZE):
                yield _build_spanning_forest(
                    batch["members"][start : start + TILE_BATCH_SIZE], radius
                )

    members = tiles.agg(F.collect_list("fingerprint").alias("members")).select(
        "members"
    )
    return members.mapInArrow(find_edges, "a long, b long")


def _group_by_fingerprint(
    docs: DataFrame, shingle_words: int, radius: int, tile_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's fingerprint, and a mapping from each fingerprint to its group's representative row.

    In the mapping, `first` is the representative's row key and `holds_first` is true if it has that fingerprint.
    """
    fingerprints = stage(
        docs.select(
            row_key().alias("row"),
            fingerprint("text", shingle_words).alias("fingerprint"),
        )
    )
    sort_key = F.struct(F.col("row.doc_id").isNull().alias("nameless"), "row")
    with Scratch(docs.sparkSession) as scratch:
        distinct = stage(
            fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("own")),
            scratch,
        )
        components = connected_components(
            find_fingerprint_links(distinct, radius, tile_size, scratch), scratch
        )
        members = stage(
            components.toDF("fingerprint", "component").join(distinct, "fingerprint"),
            scratch,
        )
        representatives = stage(
            members.groupBy("component").agg(F.min("own").alias("head")), scratch
        )
        salting = Salting.sampled(members, "component")
        representatives = salting.join(
            members, representatives, ["component"], spread_by="fingerprint"
        ).select("fingerprint", "head")
        representative_key = F.coalesce("head.row", "own.row")
        columns = (
            "fingerprint",
            representative_key.alias("first"),
            (representative_key == F.col("own.row")).alias("holds_first"),
        )
        return fingerprints, stage(
            distinct.join(representatives, "fingerprint", "left").select(*columns)
        )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words, word_offsets = split_words(pc.ascii_lower(texts))
    # Join all words with single spaces so that every shingle is a contiguous slice of one buffer.
    joined = pc.binary_join(
        pa.LargeListArray.from_arrays([0, len(words)], words),
        pa.scalar(" ", words.type),
    )
    joined, byte_offsets = joined[0].as_buffer().to_pybytes(), sizes_to_offsets(
        pc.binary_length(words).to_numpy() + 1
    )
    shingle_lengths = np.minimum(np.diff(word_offsets), shingle_words)
    shingle_counts = np.diff(word_offsets) - shingle_lengths + (shingle_lengths > 0)
    first_words = concat_ranges(word_offsets[:-1], shingle_counts)
    starts = byte_offsets[first_words]
    ends = byte_offsets[first_words + np.repeat(shingle_lengths, shingle_counts)] - 1

    bit_counts = np.zeros((len(texts), 64), np.int64)
    shingle_offsets = sizes_to_offsets(shingle_counts)
    for i in range(0, len(starts), SHINGLE_BATCH_SIZE):
        spans = zip(
            starts[i : i + SHINGLE_BATCH_SIZE].tolist(),
            ends[i : i + SHINGLE_BATCH_SIZE].tolist(),
        )
        hashes = np.array(
            [xxh64_intdigest(joined[start:end], SEED) for start, end in spans], "<u8"
        )
        batch_offsets = (shingle_offsets - i).clip(0, len(hashes))
        for bit, is_set in enumerate(
            np.unpackbits(hashes.view(np.uint8).reshape(-1, 8).T.copy(), axis=0)
        ):
            bit_counts[:, bit] += reduce_groups(
                np.add, is_set.astype(np.int64), batch_offsets
            )
    return pa.array(np.packbits(2 * bit_counts > shingle_counts[:, None]).view("<i8"))


def _build_spanning_forest(tiles: pa.Array, radius: int) -> pa.RecordBatch:
    """Compare all pairs within each tile and emit one edge from each non-root fingerprint to its union-find root."""
    fingerprints = tiles.flatten().to_numpy()
    tile_sizes = pc.list_value_length(tiles).to_numpy()
    nodes, node_ids = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(nodes))
    tile_ends = np.repeat(np.cumsum(tile_sizes), tile_sizes)
    left = np.arange(len(fingerprints))
    for offset in range(1, tile_sizes.max()):
        left = left[left + offset < tile_ends[left]]
        matches = left[
            np.bitwise_count(
                (fingerprints[left] ^ fingerprints[left + offset]).view(np.uint64)
            )
            <= radius
        ]
        edges = node_ids[np.stack([matches, matches + offset])]
        while (edges := edges[:, roots[edges[0]] != roots[edges[1]]]).size:
            np.minimum.at(roots, roots[edges].max(0), roots[edges].min(0))
            while (roots[roots] != roots).any():
                roots = roots[roots]
    return pa.record_batch({"a": nodes[roots], "b": nodes}).filter(
        nodes[roots] != nodes
    )
