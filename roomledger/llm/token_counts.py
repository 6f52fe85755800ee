"""Per-document token counts for flat token files, which have no index and delimit documents with a separator id.

Files are split into blocks that tasks scan independently. A document that starts in an earlier block gets its offset
and ordinal from a prefix scan over the block summaries, so a file of any size is read once and in parallel.
"""

import os
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.llm.frames import stage
from roomledger.operators.running import order_by_number, running

BLOCK_SCAN_SCHEMA = "path string, block long, file_tokens long, separators array<long>"
BLOCKS_PER_TASK = 4


def count_document_tokens(
    spark: SparkSession,
    files: str | os.PathLike,
    separator: int,
    *,
    id_type: str = "<u2",
    block_tokens: int = 2**22,
) -> DataFrame:
    """Return each document's `path`, zero-based `ordinal` and `start` in that file, `n_tokens` and `terminated` flag.

    `files` is a file, directory or glob accessible to both Spark and pyarrow, and `id_type` is a numpy dtype. The
    separator isn't counted, so two consecutive separators delimit an empty document. Tokens after a file's last
    separator form a final, unterminated document. Trailing bytes shorter than one token id are ignored, and an empty
    file or directory gives no rows.
    """
    id_type = np.dtype(id_type)
    if (
        block_tokens < 1
        or not np.iinfo(id_type).min <= separator <= np.iinfo(id_type).max
    ):
        raise ValueError(
            "block_tokens must be positive, and the separator must fit the id type"
        )

    def scan_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, row in enumerate(batch.to_pylist()):
                offset = row["block"] * block_tokens
                token_ids = _read_token_ids(
                    row["path"],
                    id_type,
                    offset,
                    min(block_tokens, row["file_tokens"] - offset),
                )
                positions = offset + np.flatnonzero(token_ids == separator)
                yield batch[i : i + 1].append_column(
                    "separators",
                    pa.ListArray.from_arrays([0, len(positions)], positions),
                )

    file_listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(str(files))
    )
    file_sizes = file_listing.selectExpr(
        "path", f"length div {id_type.itemsize} as file_tokens"
    ).filter("file_tokens > 0")
    last_block = F.expr(f"(file_tokens - 1) div {block_tokens}")
    blocks = file_sizes.select(
        "path",
        F.explode(F.sequence(F.lit(0), last_block)).alias("block"),
        "file_tokens",
    )
    n_partitions = (
        blocks.count() * block_tokens // (BLOCKS_PER_TASK * 2**22)
        + spark.sparkContext.defaultParallelism
    )
    return _blocks_to_documents(
        stage(
            blocks.repartition(n_partitions, "path", "block").mapInArrow(
                scan_blocks, BLOCK_SCAN_SCHEMA
            )
        ),
        block_tokens,
    )


def resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified Spark path to a pyarrow filesystem and a path within it."""
    return FileSystem.from_uri(quote(path, safe=":/@").replace("s3a://", "s3://", 1))


def _read_token_ids(
    path: str, id_type: np.dtype, offset: int, count: int
) -> np.ndarray:
    filesystem, path = resolve_filesystem(path)
    with filesystem.open_input_file(path) as file:
        return np.frombuffer(
            file.read_at(count * id_type.itemsize, offset * id_type.itemsize),
            id_type,
            count,
        )


def _blocks_to_documents(scanned_blocks: DataFrame, block_tokens: int) -> DataFrame:
    separator_count = F.size("separators").alias("count")
    last_separator = F.array_max("separators").alias("last")
    aggregates = {
        "earlier": (F.sum, F.col("count")),
        "previous": (F.max, F.col("last")),
    }
    prefixes = running(
        scanned_blocks.select("path", "block", separator_count, last_separator),
        ["path"],
        order_by_number("block"),
        aggregates,
    )
    blocks = scanned_blocks.join(
        prefixes.fillna({"earlier": 0, "previous": -1}), ["path", "block"]
    )

    # An unterminated document ends at the end of the file.
    file_tokens = F.col("file_tokens")
    is_unterminated = ((F.col("block") + 1) * block_tokens >= file_tokens) & (
        F.coalesce("last", "previous") < file_tokens - 1
    )
    ends = F.when(is_unterminated, F.array_append("separators", file_tokens)).otherwise(
        F.col("separators")
    )
    spans = F.arrays_zip(
        F.array_prepend(ends, F.col("previous")).alias("before"), ends.alias("end")
    )
    documents = blocks.select(
        "path", "earlier", "file_tokens", F.posexplode(spans).alias("place", "span")
    )
    return documents.filter("span.end is not null").select(
        "path",
        (F.col("earlier") + F.col("place")).alias("ordinal"),
        (F.col("span.before") + 1).alias("start"),
        (F.col("span.end") - F.col("span.before") - 1).alias("n_tokens"),
        (F.col("span.end") < file_tokens).alias("terminated"),
    )
