"""Pack documents into fixed-capacity sequences using sum-of-squares bin packing (Csirik et al., 2006).

A histogram counts the partially filled sequences at each fill level. Each document is assigned to the level that
minimizes the sum of squared counts. This maintains a variety of gap sizes, so later documents tend to fill one exactly.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomledger.llm.batches import (
    sizes_to_offsets,
    limit_arrow_batch_size,
    releasing_memory,
    iter_slices,
)
from roomledger.llm.frames import text_or_empty
from roomledger.llm.tokenizing import Vocabulary

PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
ID_TYPE = np.dtype("<u4")


class Piece(NamedTuple):
    document: int
    start: int
    length: int


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    capacity: int = 4096,
    end_id: int = 2,
    top_up: bool = True,
    run_tokens: int = 2**23,
) -> DataFrame:
    """Tokenize each text, append `end_id` and pack its pieces into sequences of at most `capacity` tokens.

    Returns one row per piece: `doc_id`, its `start` and `length` within the document's `doc_tokens` tokens, its
    `sequence_id` and `offset` in that sequence, and the token `ids` as little-endian 32-bit integers. Sequence ids
    are unique but not consecutive. There is no shuffle: each task packs its own partition in runs of about
    `run_tokens` tokens, sorted by `doc_id` so that retries are deterministic. With `top_up`, the least-filled
    sequences of a run are split to fill the others, leaving at most one partially filled. Otherwise, only documents
    longer than `capacity` are split.

    A null or empty text produces only `end_id`. Every row is packed, including duplicates and rows with a null id.
    Other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")

    def tokenize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        encode = vocabulary.encoder()
        for batch in batches:
            for part in iter_slices(batch["text"]):
                encoded = encode(batch["text"][part])
                offsets = encoded.offsets.to_numpy()
                # Copy the ids, because a view would keep the whole batch of texts in memory until the run ends.
                doc_ids = pa.concat_arrays([batch["doc_id"][part]])
                yield doc_ids, np.diff(offsets) + 1, np.insert(
                    encoded.values.to_numpy(), offsets[1:], end_id
                )

    @releasing_memory
    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_sequence_id = TaskContext.get().partitionId() << 32
        for doc_ids, sizes, token_ids in _buffer_token_runs(
            tokenize_batches(batches), run_tokens
        ):
            sequences = pack_sum_of_squares(sizes.tolist(), capacity)
            sequences = fill_gaps(sequences, capacity) if top_up else sequences
            yield _build_piece_batch(
                sequences, next_sequence_id, doc_ids, sizes, token_ids
            )
            next_sequence_id += len(sequences)
            del token_ids

    limit_arrow_batch_size(docs.sparkSession)
    texts_df = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8(text_or_empty()).alias("text")
    )
    return texts_df.sortWithinPartitions("doc_id", "text").mapInArrow(
        pack_partition, PIECES_SCHEMA
    )


def assemble_sequences(
    pieces: DataFrame, *, capacity: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into rows of `sequence_id`, `n_tokens` and `ids`.

    Sequences are padded to `capacity` unless their length is a power of two, and never exceed `capacity` regardless of
    document length. Empty input produces no rows. Other columns, including `doc_id`, are ignored.
    """
    ordered_ids = F.sort_array(F.collect_list(F.struct("offset", "ids")))["ids"]
    concatenated = F.aggregate(
        ordered_ids, F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    sequences_df = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), concatenated.alias("ids")
    )
    padded_length = (
        F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens"))
        .otherwise(capacity)
        .cast("int")
    )
    padding = F.lit(np.array([pad_id], ID_TYPE).tobytes())
    return sequences_df.withColumn(
        "ids", F.rpad("ids", padded_length * ID_TYPE.itemsize, padding)
    )


def pack_sum_of_squares(sizes: Iterable[int], capacity: int) -> list[list[Piece]]:
    """Pack documents in input order, splitting full sequences off long ones first. Ties go to the highest fill level."""
    sequences: list[list[Piece]] = []
    open_by_level = defaultdict(list)
    counts = np.zeros(capacity + 1, np.int64)
    for doc_idx, size in enumerate(sizes):
        remainder = size % capacity
        sequences += [
            [Piece(doc_idx, start, capacity)]
            for start in range(0, size - remainder, capacity)
        ]
        if not remainder:
            continue
        # Removing a sequence from a level with count n changes the sum of squares by 1 - 2n; adding one, by 2n + 1.
        # Empty and full sequences aren't counted.
        levels = np.append(
            np.flatnonzero(counts[: capacity - remainder + 1] > 0)[::-1], 0
        )
        deltas = (1 - 2 * counts[levels]) * (levels > 0) + (
            2 * counts[levels + remainder] + 1
        ) * (levels + remainder < capacity)
        level = int(levels[deltas.argmin()])
        if level:
            counts[level] -= 1
            sequence = open_by_level[level].pop()
        else:
            sequences.append(sequence := [])
        sequence.append(Piece(doc_idx, size - remainder, remainder))
        if level + remainder < capacity:
            counts[level + remainder] += 1
            open_by_level[level + remainder].append(sequence)
    return sequences


def fill_gaps(sequences: list[list[Piece]], capacity: int) -> list[list[Piece]]:
    """Split the least-filled sequences to fill the others, until at most one is partially filled."""

    def free_space(sequence: list[Piece]) -> int:
        return capacity - sum(piece.length for piece in sequence)

    sequences = sorted(map(list, sequences), key=free_space)
    for sequence in sequences:
        n_free = free_space(sequence)
        while n_free and sequences[-1] is not sequence:
            doc_idx, start, length = sequences[-1].pop()
            n_moved = min(length, n_free)
            sequence.append(Piece(doc_idx, start + length - n_moved, n_moved))
            n_free -= n_moved
            if n_moved < length:
                sequences[-1].append(Piece(doc_idx, start, length - n_moved))
            elif not sequences[-1]:
                sequences.pop()
    return sequences


def _buffer_token_runs(
    chunks: Iterator[tuple], run_tokens: int
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Buffer `(doc_ids, sizes, token_ids)` chunks into runs of at least `run_tokens` tokens. The last may be shorter."""

    def collect_run(first_chunk: tuple) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        run = [first_chunk]
        while sum(len(token_ids) for _, _, token_ids in run) < run_tokens and (
            chunk := next(chunks, None)
        ):
            run.append(chunk)
        doc_ids, sizes, token_ids = zip(*run)
        return (
            pa.concat_arrays(doc_ids),
            np.concatenate(sizes),
            np.concatenate(token_ids, dtype=ID_TYPE),
        )

    return map(collect_run, chunks)


def _build_piece_batch(
    sequences: list[list[Piece]],
    first_sequence_id: int,
    doc_ids: pa.Array,
    sizes: np.ndarray,
    token_ids: np.ndarray,
) -> pa.RecordBatch:
    rows = []
    for sequence_id, sequence in enumerate(sequences, first_sequence_id):
        offset = 0
        for piece in sequence:
            rows.append((*piece, sequence_id, offset))
            offset += piece.length
    doc_idx, starts, lengths, sequence_ids, offsets = np.array(sorted(rows), np.int64).T
    # Sorted by document and start, the pieces are contiguous slices of `token_ids`.
    byte_offsets = (sizes_to_offsets(lengths) * ID_TYPE.itemsize).astype(np.int32)
    token_bytes = pa.Array.from_buffers(
        pa.binary(),
        len(rows),
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(token_ids)],
    )
    columns = [
        doc_ids.take(doc_idx),
        starts,
        lengths,
        sizes[doc_idx],
        sequence_ids,
        offsets,
        token_bytes,
    ]
    return pa.record_batch(
        columns, names=[column.split()[0] for column in PIECES_SCHEMA.split(",")]
    )
