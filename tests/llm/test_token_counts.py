import random
from pathlib import Path

import numpy as np
import pytest

from roomledger.llm.token_counts import count_document_tokens


@pytest.mark.parametrize(
    ("id_type", "separator", "block_tokens"),
    [("<u2", 0x0100, 7), (">u4", 70_000, 1), ("u1", 0, 999)],
)
def test_finds_documents_regardless_of_block_boundaries(
    spark, tmp_path, id_type, separator, block_tokens
):
    rng, expected = random.Random(0), []
    files = {
        "many.bin": ([rng.choice([0, 1, 6, 7, 30]) for _ in range(40)], 0),
        "open end ö%41.bin": ([6, 0], 20),
        "no separator": ([], 14),
        "only separators": ([0, 0, 0], 0),
        "empty": ([], 0),
    }
    for name, (doc_sizes, trailing_size) in files.items():
        token_ids = []
        for ordinal, size in enumerate(
            doc_sizes + [trailing_size] * bool(trailing_size)
        ):
            expected.append(
                (name, ordinal, len(token_ids), size, ordinal < len(doc_sizes))
            )
            # If a read is misaligned by one byte, two adjacent ids would look like the 0x0100 separator.
            token_ids += [1] * size + [separator] * (ordinal < len(doc_sizes))
        (tmp_path / name).write_bytes(
            np.array(token_ids, id_type).tobytes()
            + b"\0" * (np.dtype(id_type).itemsize - 1)
        )
    actual = count_document_tokens(
        spark, tmp_path, separator, id_type=id_type, block_tokens=block_tokens
    ).collect()
    assert sorted((Path(path).name, *rest) for path, *rest in actual) == sorted(
        expected
    )


@pytest.mark.usefixtures("as_if_large")
def test_document_spanning_many_blocks_of_large_file(spark, tmp_path):
    token_ids = np.ones(3_000_000, "<u2")
    token_ids[[4, -1]] = 9
    token_ids.tofile(tmp_path / "large.bin")
    actual = (
        count_document_tokens(spark, tmp_path / "*.bin", 9, block_tokens=10_000)
        .drop("path")
        .collect()
    )
    assert sorted(map(tuple, actual)) == [(0, 0, 4, True), (1, 5, 2_999_994, True)]


def test_empty_directory_and_out_of_range_separator(spark, tmp_path):
    assert count_document_tokens(spark, tmp_path, 0).collect() == []
    with pytest.raises(ValueError, match="separator"):
        count_document_tokens(spark, tmp_path, 70_000)
